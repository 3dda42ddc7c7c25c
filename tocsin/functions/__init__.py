"""Row-level column functions. All use built-in Spark expressions and support both batch and streaming DataFrames."""
