"""Column expressions for timestamps, distances, JSON Lines parsing and ping validation."""
