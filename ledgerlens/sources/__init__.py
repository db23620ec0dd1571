"""Readers and writers: project tables, landed statements, CSV files,
versioned snapshots and relational-database export."""
