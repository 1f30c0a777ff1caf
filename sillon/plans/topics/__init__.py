"""Batch topic processing: decoding, replay, and audits of ordering, latency and schema."""
