"""Statistical models of attendance: predictions, forecasts, shift effects and staff profiles."""
