"""Readers and writers: CSV, Parquet, named views, appends and clustered writes."""

from basketry.sources.files import (append_rows, bronze_view, clustered_write, csv_scan, parquet_scan,
                                    parquet_sink, read_table, sink_path)

__all__ = ["append_rows", "bronze_view", "clustered_write", "csv_scan", "parquet_scan", "parquet_sink",
           "read_table", "sink_path"]
