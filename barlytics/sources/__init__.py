"""Readers and writers for input tables, CSV files, versioned tables and the warehouse."""
