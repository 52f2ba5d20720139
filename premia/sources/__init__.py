"""Readers for the landed inputs and writers for the tables the jobs maintain."""
