"""Readers of the stored tables and of raw landed input."""
