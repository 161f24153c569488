"""Rankings and demand forecasts for city service requests."""
