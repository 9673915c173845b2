"""Column expressions: cleaning rules, seeded hashing, name normalisation."""
