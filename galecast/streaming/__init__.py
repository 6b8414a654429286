"""Streaming jobs that read from a landing directory and incrementally update store tables.

Forecast data is accepted however late it arrives, so a watermark could never evict streaming state. Spark's state store
holds only the small per-message state. State that scales with the wind data is kept in tables partitioned by run, and
each micro-batch reads only the runs it affects.
"""
