"""Reusable DataFrame operators: current documents, validation, first-per-key,
keyed merges into stored tables and the warehouse's storage layout."""
