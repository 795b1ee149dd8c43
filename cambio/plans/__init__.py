"""Whole jobs over a folder of stored tables: read, compute, return or write."""
