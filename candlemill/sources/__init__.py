"""Data sources and sinks: the quote API, text files, Parquet and databases."""
