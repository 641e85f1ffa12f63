"""Readers: JSON (typed or inferred), CSV folders, staging by name, position or JSON path, and file
listing and path templates."""
