"""Rental listings: extraction, the consolidated snapshot and rent reports."""
