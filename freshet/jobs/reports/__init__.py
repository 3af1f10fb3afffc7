"""Jobs that load report feed pulls into their target tables and monitor data quality."""
