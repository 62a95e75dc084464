"""Reusable DataFrame operators: conforming, quality rules, keys, set operations, graphs and models."""
