"""Batch jobs that write and publish tables.

Each mart layer writes to a publication and leaves the commit to the caller, so multiple layers
can be published atomically. Downstream tables read the materialized upstream tables, which avoids
recomputation and gives the optimizer accurate size statistics for join planning.
"""
