"""Structured Streaming jobs that keep basket and household tables current."""
