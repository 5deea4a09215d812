"""Readers and writers for source directories, the landing zone and warehouse tables."""
