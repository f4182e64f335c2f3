"""Readers for the raw tables (batch) and their folders (streams)."""
