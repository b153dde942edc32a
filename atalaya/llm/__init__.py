"""Operators that turn a web-scale text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Only the required columns are read, so extra columns cannot cause name collisions.
- Null text is treated as an empty string, and empty input produces an empty result.
- IDs may be null or non-unique: every input row is processed, including duplicates.
- Materialized data is written under ``spark.checkpoint.dir``, so it survives executor loss.
"""
