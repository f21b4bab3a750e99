"""Column-level building blocks: business rules, parsing and text helpers."""
