"""Report functions that transform the sales fact table or raw sources into a result table.

Several scan the fact table more than once, so pass a materialized one, as returned by `build_fact`.
"""
