"""DataFrame transformations. The branch is a column, so one query plan covers every branch.

Operators expect missing numbers to be null rather than NaN, which `sources.tables.Tables` ensures.
"""
