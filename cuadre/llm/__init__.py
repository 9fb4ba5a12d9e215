"""Operators of the training-corpus pipeline."""
