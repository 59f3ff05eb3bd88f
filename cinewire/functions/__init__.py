"""Column functions: rounding, labels, text cleaning, dates and sentiment."""
