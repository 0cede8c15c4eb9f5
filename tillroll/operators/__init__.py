"""Domain-agnostic DataFrame operators.

They take column names as arguments and stay distributed when the data is heavily skewed to one key.
"""
