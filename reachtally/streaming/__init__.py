"""Streaming jobs that incrementally update stored tables as source files arrive.

No job uses a watermark, because rows that arrive weeks late must still count and some are dated far
in the future. State therefore never expires. It is kept in stored tables partitioned by date, and
each micro-batch reads and writes only the affected partitions.

A job can be stopped at any point and restarted with the same `output_dir`; changing `rules`
requires a new one. Each batch commits its results under its batch ID before marking its rows as
processed. A replay therefore either sees the same rows as new or finds its results committed.

Without `every`, an entry point processes the files added since its last call and returns its table.
With a trigger interval, such as `every="5 minutes"`, it keeps running.
"""
