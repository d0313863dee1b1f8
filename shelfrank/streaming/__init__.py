"""Structured Streaming jobs that incrementally update tables as files arrive.

A job takes ``(spark, sources)``, a ``target`` directory for its tables and checkpoint, and a
:class:`~shelfrank.streaming.deliveries.TriggerSettings`. By default it processes all available files and
returns its output table. When restarted with the same target, it resumes from the checkpoint with the new files.

Rows may arrive arbitrarily late, so no job uses a watermark. Unbounded state is stored in the job's own
tables, where date partitions that a micro-batch does not affect are pruned. Spark's state store holds only
hourly and daily aggregates.
"""
