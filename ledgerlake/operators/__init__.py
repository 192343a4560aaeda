"""Reusable DataFrame operators: rules, key splits, dedup, ids, updates, graphs, sketches."""
