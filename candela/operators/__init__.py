"""DataFrame -> DataFrame transforms over candles, responses and run events."""
