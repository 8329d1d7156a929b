"""Runnable jobs.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that also
write files take an ``output_dir``; if it is omitted, they use a new directory on the shared
storage configured by ``spark.checkpoint.dir``.
"""
