"""Shared column expressions for domain rules: validation, titles, dates and CSV field parsing."""
