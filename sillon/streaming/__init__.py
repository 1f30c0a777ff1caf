"""Structured Streaming jobs: producers, alert detectors, the archive and continuously updated views."""
