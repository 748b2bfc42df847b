"""Readers and writers for files, the Spark catalog, JDBC databases and small local DataFrames."""
