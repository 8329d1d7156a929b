"""Readers, parsers and stores that encapsulate file layouts and payload formats."""
