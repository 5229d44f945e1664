"""Retail catalogue jobs for books and marketplace products, sourced from HTML pages and JSON documents."""
