"""Sale-premium analytics on Spark.

Ingests landed marketplace sale-history responses, keeps the newest version of
every sale, derives model features and log price-premium targets, profiles
them, and fits and compares regressors on a time-ordered split.  Everything is
expressed as DataFrame transformations so that Catalyst plans the work and it
scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
