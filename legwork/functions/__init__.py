"""Column expressions that clean and classify individual values."""
