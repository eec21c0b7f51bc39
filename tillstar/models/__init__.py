"""Models trained on past transactions. Each is fitted on one DataFrame and applied to another."""
