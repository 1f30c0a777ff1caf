"""Stored sensor readings: derived measures, latest readings and alert rule calibration."""
