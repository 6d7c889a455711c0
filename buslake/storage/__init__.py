"""Storage for the data lake layers, the quarantine, and Parquet or JDBC warehouses."""
