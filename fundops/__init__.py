"""fundops: daily operations of pooled investment funds on Spark.

Each operator is a DataFrame-to-DataFrame function that handles every date and
every pool in one Spark plan. Jobs in :mod:`fundops.plans.jobs` load the input
tables from a folder, run the operators and, where a job persists results,
write them to a store under the session's checkpoint folder.
"""

__all__ = ["settings"]
