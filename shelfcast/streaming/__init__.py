"""Structured Streaming jobs that update tables as orders, requests and predictions arrive.

No job sets a watermark, so late rows always count toward their event month. All sinks are
idempotent for replayed batches, so restarting from a checkpoint causes no data loss or duplicates.

The ``*_writer`` functions accept any streaming DataFrame and leave the trigger to the caller. The
``stream_*`` jobs run them on an input table's files and stop once all files are processed.
"""
