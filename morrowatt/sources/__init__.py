"""Readers for tables and raw input files, and writers for job results."""
