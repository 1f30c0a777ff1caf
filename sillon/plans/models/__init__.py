"""Models and forecasts. Each is trained only on data before a cutoff and evaluated on data after it."""
