"""Readers and writers: files, catalog tables, JDBC and HTTP fetches."""
