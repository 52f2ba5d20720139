"""Whole jobs composed from the operators: ingest, merges, profiling and training."""
