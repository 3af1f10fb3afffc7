"""Freshet uses Spark to keep warehouse tables in sync with report, HR and file store feeds."""

__version__ = "0.1.0"
