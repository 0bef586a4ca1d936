"""Reusable DataFrame operators: ranking and numbering, merges of stored
tables, connected components and spatial joins."""
