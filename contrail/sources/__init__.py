"""Readers and writers: stored tables, delivered CSV files, landed feed responses and JDBC."""
