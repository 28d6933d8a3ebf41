"""Jobs that correct misspelt district and mechanism names."""
