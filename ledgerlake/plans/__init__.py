"""Warehouse jobs built from the operators: validation, dimensions, the fact and reports."""
