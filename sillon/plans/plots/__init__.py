"""Plot-level economics, water and disease analytics for the season, from the daily farm table and field events."""
