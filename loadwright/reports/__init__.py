"""Read-only reports on topics, the log, snapshots and subscriptions."""
