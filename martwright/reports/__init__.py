"""The thirty standard business reports, grouped by subject area."""
