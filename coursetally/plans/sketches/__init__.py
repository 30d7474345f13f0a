"""Approximate aggregates from bounded-size sketches, for logs too large to count exactly every day."""
