"""Spark jobs that turn a call centre's order audit log into tables, KPIs and forecasts."""

from deskfunnel.config import DateWindow, Funnel
from deskfunnel.sources.warehouse import Warehouse

__all__ = ["DateWindow", "Funnel", "Warehouse"]
