"""Ingest a stored crawl and scraped records into the store, and validate the result."""
