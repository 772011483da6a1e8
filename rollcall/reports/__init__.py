"""The four standard reports and the datasets for the dashboard charts."""
