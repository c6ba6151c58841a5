"""Whole jobs: read tables from a data folder, fit, store and apply models."""
