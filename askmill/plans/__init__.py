"""Warehouse models and the jobs that build and update them."""
