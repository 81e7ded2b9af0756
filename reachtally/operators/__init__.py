"""DataFrame transformations shared across jobs.

Any key may be heavily skewed, so each operator either pre-aggregates before the shuffle or
distributes a key's rows across multiple tasks.
"""
