"""Churn labels, splits, metrics and MLlib models for delivery time and churn."""
