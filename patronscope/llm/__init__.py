"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- They take DataFrames and column names. Other columns pass through or are ignored regardless of
  their names, except that a column with the same name as an output column is overwritten.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Intermediate tables are written to the shared ``spark.checkpoint.dir`` to survive executor loss.
"""
