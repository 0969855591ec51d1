"""Readers and decoders of the landed tables."""
