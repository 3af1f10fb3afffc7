"""Jobs that train a model on the jobs table, save it and score every row."""
