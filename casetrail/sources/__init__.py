"""Readers: case tables, files, the paged open-data API and JDBC."""
