"""Column expressions that each implement one business rule."""
