"""Spark jobs that turn a stored crawl of photo blogs into post and image tables, and report on them."""

__version__ = "0.1.0"
