"""Matching and scoring models trained on the portfolio and its accepted and rejected recodes."""
