"""Streaming jobs. Each takes ``(spark, input_dir, output_dir)``.

Each run processes the files that have arrived since the last run with the same output directory
and returns the updated table. A job can be interrupted at any point and restarted without losing
or duplicating rows. Corrections arrive months late, so no watermarks are used and late data is
never dropped.
"""
