"""Readers and writers: stored tables, CSV files, landed lines and JDBC."""
