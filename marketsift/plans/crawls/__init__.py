"""Crawl analysis jobs: fetched pages, fetch order and extraction results."""
