"""Readers that turn stored tables, staged files and landed payloads into typed DataFrames."""
