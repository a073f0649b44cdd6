"""Per-task array kernels for tiled sparse matrix multiplication (see ``operators.tiles``).

Spark partitions the work into tiles and merges the results. A kernel multiplies the entries of one tile that
have matching keys, sums the products per cell, and reduces the cells locally before emitting any output.
"""
