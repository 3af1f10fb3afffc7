"""Readers for feeds that are landed as tables or files, or fetched from a remote service."""
