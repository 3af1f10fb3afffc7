"""Jobs that process the materials price book."""
