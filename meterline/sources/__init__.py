"""Readers and writers for feeds, stored tables, CSV dimensions and GeoJSON downloads."""
