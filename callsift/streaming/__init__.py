"""Structured Streaming versions of cleaning, de-duplication, daily counts and loads."""
