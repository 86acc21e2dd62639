"""Operators that prepare a text corpus for language model training. Nothing else in the library imports them.

They share these conventions:

- Null text is treated as empty, and texts are always processed in full.
- Per-document operators return their input rows with result columns appended. A result column overwrites any input
  column of the same name. All other columns pass through untouched, including nulls.
- Duplicate rows are preserved and get identical results, unless the operator's purpose is deduplication.
- Data that is read more than once is written to the shared `spark.checkpoint.dir` folder, so it survives executor loss.
"""
