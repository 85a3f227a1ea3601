"""Models trained on the archive and history up to a cutoff date and evaluated on later data.

Results are deterministic regardless of input partitioning: training uses counts and integer sums,
which don't depend on aggregation order.
"""
