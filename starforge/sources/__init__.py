"""Readers and writers: Parquet inputs, CSV, zipped CSV, SAS files, the label file and sinks."""
