"""Readers for input tables and storage for collections, exports and incrementally merged tables."""
