"""Streaming jobs that update output tables incrementally as files arrive, avoiding a full recompute.

Each job is called as ``job(spark, data_dir, output_dir)``, processes any new files and returns the output table.
Call it again with the same ``output_dir`` to resume from its checkpoint, or pass a ``Pace`` with an
interval to keep it running. Results do not depend on batching, arrival order or restarts. No watermark
is set, because late-arriving responses must always be counted.
"""
