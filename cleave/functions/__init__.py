"""Column expressions: fingerprints and seeded hashes, type conversion, type mapping, spec checks."""
