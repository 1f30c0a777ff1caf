"""Cross-source region reports: data coverage, name reconciliation and risk scoring."""
