"""Readers of stored tables and files, and writers of job outputs."""
