"""marketframe: stock-research analytics as Spark jobs.

Every operator is a function from DataFrames to DataFrames that answers for
every company, listing or user at once; a point lookup is a filter on the
result.  Jobs in :mod:`marketframe.plans` read tables from a folder, run the
operators and, where the job owns a table, write new snapshots of it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
