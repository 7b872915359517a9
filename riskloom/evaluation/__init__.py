"""Classifier evaluation and comparison."""
