"""Readers and writers: Parquet tables, delimited text, cell tables, sequence files, JDBC."""
