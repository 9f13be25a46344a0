"""Reading and writing transaction data: CSV files, Parquet tables, landing copies."""
