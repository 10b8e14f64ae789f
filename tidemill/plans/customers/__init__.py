"""Customer pipelines: SCD Type 2 history, catalog tables and identity resolution."""
