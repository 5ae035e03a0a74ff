"""Streaming tables updated incrementally from incoming facts and submissions between weekly loads."""
