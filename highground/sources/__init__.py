"""Reading, writing and storing tables."""
