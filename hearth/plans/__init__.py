"""The housing jobs composed from the general operators."""
