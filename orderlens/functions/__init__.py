"""Column expressions for timestamps, codes, monetary amounts and payment outcomes."""
