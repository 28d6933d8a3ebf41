"""Validation and ingestion of uploaded workbooks and delivered shapefiles."""
