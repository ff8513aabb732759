"""Classifiers that predict missing labels from geometry."""
