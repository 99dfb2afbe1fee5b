"""Readers and writers: the raw table folder, CSV and JDBC."""
