"""DataFrame -> DataFrame operators over typed candle tables."""
