"""Maintenance not covered by insert-only loads, and derived tables alongside the star schema."""
