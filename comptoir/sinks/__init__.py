"""Writers: CSV (plain, single-file, per key), text pairs, Parquet, ORC, JDBC."""
