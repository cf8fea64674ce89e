"""DataFrame operators: each takes frames and column names, returns a frame."""
