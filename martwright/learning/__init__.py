"""Machine learning models trained on warehouse data and evaluated on a holdout period."""
