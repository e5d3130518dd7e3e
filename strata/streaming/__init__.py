"""The quote feed as Structured Streaming queries."""
