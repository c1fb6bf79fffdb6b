"""Readers: the intake tables of a landing zone, curated tables, and raw files."""
