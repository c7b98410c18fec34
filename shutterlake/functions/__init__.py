"""Column expressions. All of them tolerate malformed input and are independent of the session time zone."""
