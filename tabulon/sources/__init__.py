"""Readers and writers: Parquet tables, JSON documents, typed CSV, text and binary files, JDBC."""
