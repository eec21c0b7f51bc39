"""Parse, validate and profile raw text rows."""
