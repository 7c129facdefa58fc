"""Structured Streaming jobs over the opportunity change feed and the lead extract."""
