"""Structured Streaming versions of the loads and of live aggregates over them.

Landed files are read with the file stream source (one landing day per micro-batch keeps the
landing order); every query keeps its progress in a checkpoint folder so a restart neither
loses nor repeats rows. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
writes made idempotent by tagging each write with its batch id.
"""
