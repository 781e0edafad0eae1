"""Readers of the delivered tables and declared contracts."""
