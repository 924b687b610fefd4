"""Structured Streaming versions of the extract and count jobs.

Each job returns a `DataStreamWriter` to run with `runner.start` or `runner.run_available_now`. The tracker accepts
events weeks late, so no job sets a watermark or drops late data. State therefore grows with traffic
and is stored in RocksDB; use a separate checkpoint and table for each closed period to bound it.

Visits and actions are reloaded for every micro-batch, so they only have to be stored before their events arrive.
The site registry is read when a job starts.
"""
