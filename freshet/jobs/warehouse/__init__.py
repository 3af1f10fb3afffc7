"""Jobs on the warehouse tables: scans, full loads, snapshots and repairs."""
