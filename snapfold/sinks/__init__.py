"""Writers: partition-replacing Parquet and CSV, JDBC and warehouse tables."""
