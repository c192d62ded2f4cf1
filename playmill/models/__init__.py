"""Machine learning models of listening preferences."""
