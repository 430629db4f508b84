"""Column expressions for dirty input. They return null instead of raising and ignore the session time zone."""
