"""Warehouse models and the jobs composed from the operators."""
