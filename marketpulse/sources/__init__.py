"""Readers for landed tables and decoders for the raw payload formats."""
