"""Column functions that tolerate malformed input and are independent of the session time zone."""
