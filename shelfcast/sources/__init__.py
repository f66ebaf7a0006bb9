"""Schemas, header normalisation and table storage."""
