"""Landed source extracts and the staged warehouse store."""
