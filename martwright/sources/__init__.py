"""Readers for exports and feeds, and atomic table storage that never exposes a failed job's partial writes."""
