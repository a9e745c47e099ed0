"""Column expressions that use built-in Spark functions and work on batch and streaming DataFrames."""
