"""Data quality checks on the raw data: which records are dropped or duplicated in silver, and why."""
