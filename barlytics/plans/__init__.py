"""Batch jobs that orchestrate operators, checks and writes, each with a single entry point."""
