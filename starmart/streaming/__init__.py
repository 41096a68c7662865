"""Structured Streaming pick-up of delivered files into the facts."""
