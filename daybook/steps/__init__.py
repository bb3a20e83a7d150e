"""Individual job steps exposed as standalone queries.

Use them to debug unexpected job output by running a single step on a whole table.
"""
