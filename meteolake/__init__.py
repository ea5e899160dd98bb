"""Weather observations and forecasts on Spark: raw lake, curated tables, rollups and analyses."""

__version__ = "0.1.0"
