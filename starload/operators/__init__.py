"""Reusable DataFrame operators of the loaders."""
