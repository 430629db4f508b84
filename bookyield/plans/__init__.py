"""The batch jobs that build the bronze, silver and gold tables."""
