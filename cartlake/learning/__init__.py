"""Machine learning models trained on sales, reviews and product text."""
