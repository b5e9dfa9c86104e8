"""Structured Streaming jobs over export deliveries and newly landed occurrence files."""
