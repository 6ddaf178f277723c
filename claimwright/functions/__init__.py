"""Column expressions: text clean-up, strict parsing, exact money arithmetic and calendar fields."""
