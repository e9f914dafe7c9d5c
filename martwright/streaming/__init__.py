"""Structured Streaming maintenance of the retail marts, payment checks and lending keys."""
