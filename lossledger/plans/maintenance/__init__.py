"""Validate, repair and restructure the store."""
