"""Reports on the change feed, the exchange rates and the price list."""
