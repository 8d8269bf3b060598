"""Typed table readers and the chat feed source."""
