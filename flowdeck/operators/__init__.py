"""Reusable DataFrame operators: ranking, sessions, graph components, sketches."""
