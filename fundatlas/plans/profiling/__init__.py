"""Column profiling jobs for assessing portfolio data quality."""
