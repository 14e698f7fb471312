"""Approximate aggregations that use bounded memory per result, regardless of input size."""
