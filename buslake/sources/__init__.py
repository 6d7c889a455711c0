"""Data sources: Parquet tables, external files, Excel workbooks and the transit API."""
