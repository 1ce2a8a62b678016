"""Ingest CSV uploads and database tables into the data lake and catalog them."""
