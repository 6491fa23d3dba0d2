"""Collects the reference SQL statements kept beside each job module."""

from __future__ import annotations

import importlib

JOB_MODULES = ("features", "formation", "reports", "quality", "evaluation", "model", "movement", "streams")


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over the input tables registered as views."""
    statements: dict[str, str] = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"huddle.plans.{name}")
        statements.update(getattr(module, "REFERENCE_SQL", {}))
    return statements
