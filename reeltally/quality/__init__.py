"""Data quality: raw data profiling, rejected rows with their reasons, and post-cleaning validation."""
