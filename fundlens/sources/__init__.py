"""Readers and loaders of the bank's input tables."""
