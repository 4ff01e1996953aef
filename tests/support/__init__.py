"""Shared test utilities: table builders, comparison helpers, and naive reference implementations of the jobs."""
