"""Structured Streaming jobs over the landing feed of events.

Each job reads landed Parquet files as a stream with a declared schema and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
stopped.  Per micro-batch work runs in ``foreachBatch`` against state that is
itself a Spark table (see :mod:`roamlake.streaming.state`), which makes a
replayed batch overwrite its own output instead of adding to it.
"""
