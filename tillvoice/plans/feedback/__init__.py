"""Customer feedback analyses: selected reasons and free-text comments."""
