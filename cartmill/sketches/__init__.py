"""Bounded-memory sketches and representative sampling, for when exact results are too expensive."""
