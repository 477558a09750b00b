"""Column expressions: cleaning, ordering keys and feature names."""
