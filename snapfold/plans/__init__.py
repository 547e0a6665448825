"""End-to-end jobs taking (spark, tables_dir); the .sql files beside them state expected results."""
