"""Readers and writers for plain tables, the versioned store, CSV snapshots and SQL dumps."""
