"""Writers: partitioned Parquet (batch and streaming) and dead-letter folders."""
