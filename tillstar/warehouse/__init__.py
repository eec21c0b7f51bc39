"""The sales, payment and shipping star schemas and their data quality audits."""
