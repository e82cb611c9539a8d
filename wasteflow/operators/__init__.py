"""Reusable DataFrame operators of the service."""
