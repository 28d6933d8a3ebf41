"""Readers and writers for input tables, workbooks, shapefiles, CSV exports and persisted tables."""
