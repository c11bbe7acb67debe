"""Readers for raw files and tables, and table writers that tolerate interrupted or repeated runs."""
