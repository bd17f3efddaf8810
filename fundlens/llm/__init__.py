"""Preparation of text, page and embedding tables for training language models."""
