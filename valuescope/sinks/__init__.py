"""Writers: per-symbol CSV results, the combined CSV, raw payload store, time-series store, JDBC."""
