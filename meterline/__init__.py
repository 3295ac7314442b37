"""Meterline: taxi trip processing on Apache Spark, from raw data ingestion to maps and models."""

from meterline.session import build_session, configure

__all__ = ["build_session", "configure"]
