"""Structured Streaming jobs over arriving incidents and traffic readings."""
