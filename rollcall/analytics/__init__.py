"""Analytics beyond the standard reports: department trends, employee patterns and sketches."""
