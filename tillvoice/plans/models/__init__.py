"""Models that explain scores, predict answers and purchases, and analyse comment text."""
