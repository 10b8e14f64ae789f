"""Column expressions. They start no job and work alike on batch and streaming DataFrames."""
