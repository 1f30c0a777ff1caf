"""Market price analytics: calendars, trends, regional spreads and cross-market correlation."""
