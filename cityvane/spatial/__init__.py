"""Exact planar geometry and connected components for maps that are too large for a single task."""
