"""Tests for the corpus operators. All texts, pages and archives they build are synthetic."""
