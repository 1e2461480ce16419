"""Models fitted to call data: adjusted handle time, coaching segments, expected outcomes and volume forecasts."""
