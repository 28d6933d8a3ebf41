"""Jobs that prepare the current portfolio, whose rows include district codes."""
