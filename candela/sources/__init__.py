"""Readers for the four raw inputs and their typed, cleaned forms."""
