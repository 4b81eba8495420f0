"""Full-text search over the game catalog."""
