"""Jobs that merge typed, staged batches into the jobs table and analyze the impact of those merges."""
