"""Whole ranking runs: graph preparation, the iteration loop and jobs."""
