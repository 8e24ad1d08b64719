"""Martwright builds, validates and maintains a retail sales data mart on Apache Spark."""

from martwright.jobs.mart import Mart
from martwright.jobs.refresh import Gate, Refresh
from martwright.plans.rules import DEFAULT_RULES, Rule
from martwright.session import build_session
from martwright.sources.inputs import InputFolder

__all__ = [
    "DEFAULT_RULES",
    "Gate",
    "InputFolder",
    "Mart",
    "Refresh",
    "Rule",
    "build_session",
]
