"""Readers and writers for archives, JSON and CSV files, snapshots, change sets and stored tables."""
