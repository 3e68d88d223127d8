"""Incremental star-schema loading, maintenance and reporting for retail distribution on Spark."""

from starload.functions.text import TextMode
from starload.plans.rules import Rules
from starload.plans.star import Warehouse
from starload.session import build_session
from starload.sources.jdbc import Database
from starload.sources.operational import Source
from starload.sources.table import Table

__all__ = [
    "Database",
    "Rules",
    "Source",
    "Table",
    "TextMode",
    "Warehouse",
    "build_session",
]
