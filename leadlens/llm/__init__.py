"""Preparation of text and vectors for training language models.

Each module holds one operator on DataFrames; ``jobs`` runs them on stored tables.
"""
