"""Jobs for the legacy portfolio, whose districts can only be matched by name."""
