"""Additional reports on sales, payments, shipping, customers and products."""
