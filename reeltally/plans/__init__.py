"""Batch jobs that build, validate and maintain the Bronze, Silver and Gold layers."""
