"""The load run as restartable Structured Streaming queries."""
