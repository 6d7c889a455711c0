"""ETL jobs that load each dataset from its source through the data lake into the warehouse."""
