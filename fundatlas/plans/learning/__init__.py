"""Machine learning jobs that impute missing values and detect anomalies in the portfolio."""
