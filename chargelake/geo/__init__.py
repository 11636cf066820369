"""Geospatial queries on sites: nearest neighbours, duplicate detection, coverage and routing."""
