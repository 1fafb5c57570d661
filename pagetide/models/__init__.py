"""Models for forecasting, risk scoring, clustering and estimation from censored data."""
