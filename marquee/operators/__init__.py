"""Reusable DataFrame operators: credits, per-group top-k, ordered sequences, graphs."""
