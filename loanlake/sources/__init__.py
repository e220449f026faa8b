"""Readers and writers at the edges: feed tables, landing folders, JDBC, the table store."""
