"""DataFrame-to-DataFrame operators: cleaning, derived columns, profiles, time
series and forecasts, reports, dashboard queries and row numbering."""
