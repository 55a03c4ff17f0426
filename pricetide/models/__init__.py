"""Models for consistent exchange rates, forecasts, price tiers, suggestions and anomaly scores."""
