"""Readers and writers for file formats, stored tables, table folders and databases."""
