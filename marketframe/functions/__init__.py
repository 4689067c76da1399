"""Column helpers: ordering, text, time, and the ordered per-key fold."""
