"""Spark jobs that turn a text corpus into training data for language models.

Every operator takes and returns DataFrames, and reads documents from the `doc_id` (integer) and `text`
columns. Operators that add columns follow `withColumn` semantics: an input column with the same name is
replaced, and all others pass through regardless of name. `queries` applies each operator to
a folder of Parquet tables. Nothing else in the library depends on this package.
"""
