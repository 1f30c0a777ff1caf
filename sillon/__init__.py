"""Sillon: farm, market, climate and field analytics on Apache Spark."""

from sillon.session import build_session, configure

__all__ = ["build_session", "configure"]
