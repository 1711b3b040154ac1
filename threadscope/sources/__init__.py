"""Readers and writers: stored tables, raw dumps, keyed tables, edge lists and exports."""
