"""Readers and writers for the sales-operations tables and score data."""
