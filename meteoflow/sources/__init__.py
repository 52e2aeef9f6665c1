"""Readers: tables by name, the raw zone on storage, and the weather service."""
