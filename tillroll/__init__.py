"""Retail sales analytics on Spark: cleaning, features, daily history, forecasts,
reports, dashboard queries and a streamed feed of line changes."""
