"""Composite plans: cohorts, train/test tables, training, scoring and reports."""
