"""Summary tables for maps and dashboards."""
