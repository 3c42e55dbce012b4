"""Structured Streaming jobs: current tables and live aggregates from landings."""
