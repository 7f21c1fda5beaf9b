"""Column builders for the catalog's JSON rules, and small per-value text helpers."""
