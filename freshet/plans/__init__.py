"""Load configuration: report specs and targets, HR endpoints, and the ranges to request."""
