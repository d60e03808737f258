"""Readers and writers: warehouse tables, saved pages and JSON side files."""
