"""Analyses of the curated tables: climate, forecast skill and the station network."""
