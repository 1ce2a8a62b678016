"""Masking, encryption, hashing and access control for sensitive columns."""
