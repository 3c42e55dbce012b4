"""Readers of landed tables and JSON payloads, and dataset writers."""
