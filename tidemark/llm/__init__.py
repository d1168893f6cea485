"""Text, vector and token operators for preparing language-model training data."""
