"""Structured Streaming jobs over feeds that arrive in ``received_at`` order."""
