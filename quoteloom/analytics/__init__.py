"""Time-series analytics over stored historical data.

Each ticker or series has at most one row per day, so window partitions on these keys are bounded
by the date range. Data volume grows with the number of keys, which Spark distributes across the
cluster. Unbounded groups, such as all assets on one day, are pre-aggregated or split into slices.
"""
