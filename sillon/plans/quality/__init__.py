"""Data quality: declarative checks, an audit trail, pre-load validation and row-level triage."""
