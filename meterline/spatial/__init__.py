"""Geospatial trip analysis: zone layers, spatial statistics, positions and grids."""
