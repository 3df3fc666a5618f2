"""Change history of each list, derived from the stored snapshots."""
