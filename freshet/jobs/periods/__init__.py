"""Jobs that compute calendar and reporting periods and aggregate the jobs table by them."""
