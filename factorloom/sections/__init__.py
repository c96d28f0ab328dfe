"""Operations on many numeric columns within cross-sections of any size.

A cross-section is all rows for one month or date. Spark's window functions and exact `percentile`
would sort or buffer each group in a single task, once per column. This package packs the columns
into one array and chooses a strategy based on the size of each cross-section:

* A cross-section that fits in one task is shuffled once and processed as a matrix.
* A larger one is salted into task-sized blocks. Ranks are computed by range-partitioning each
  column's distinct values (see `ranges`), and quantiles by histogram refinement (see `brackets`).

Both strategies give identical, exact results. Rows of large tables are shuffled in compressed
batches (see `parcels`).
"""
