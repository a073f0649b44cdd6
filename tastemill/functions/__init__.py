"""Column expressions: rating arithmetic, field parsing and UTC dates."""
