"""Files, folders and Parquet tables on shared cluster storage."""
