"""Plan helpers: size-checked broadcast joins and SQL views over the products."""
