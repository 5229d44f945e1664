"""Spark jobs that turn stored marketplace pages into clean tables, price reports and models."""

from marketsift.session import build_session
from marketsift.sources.store import Store

__all__ = ["Store", "build_session"]
