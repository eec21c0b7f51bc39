"""The purchase list and the six dashboard charts."""
