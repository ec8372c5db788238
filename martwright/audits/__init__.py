"""Data quality checks on the staged exports, and reconciliation of the model against them."""
