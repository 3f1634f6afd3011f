"""Readers and writers for input tables, the warehouse, landing folders and databases."""
