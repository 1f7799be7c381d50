"""Runtime metrics: raw polls, stored snapshots and thread dumps."""
