"""Structured Streaming implementations of the operators that maintain per-key state."""
