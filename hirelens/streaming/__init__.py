"""Structured Streaming jobs that keep tables current while raw responses land."""
