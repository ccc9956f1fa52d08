"""Classify machine runs as passed or failed using Gaussian mixture models."""
