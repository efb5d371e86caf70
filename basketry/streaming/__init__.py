"""Incremental and streaming maintenance of the derived tables."""
