"""Reading and writing: Parquet tables, text files, per-window folders and catalog tables."""
