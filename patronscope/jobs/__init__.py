"""Batch jobs. Each takes ``(spark, input_dir, output_dir)``, writes tables and returns a DataFrame.

If ``output_dir`` is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
