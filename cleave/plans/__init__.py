"""Whole jobs and ready-made queries over the data-preparation tables."""
