"""Statistical models of indicator scores."""
