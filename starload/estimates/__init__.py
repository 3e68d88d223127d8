"""Sketches and samples for approximate queries that avoid a full scan or shuffle."""
