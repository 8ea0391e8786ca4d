"""Readers for the pipeline's tables, files and streams."""
