"""Warehouse-safe column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_UNSAFE = re.compile(r"[^A-Za-z0-9]")


class ColumnNameCollision(ValueError):
    """Two column names became equal after sanitising."""


def safe_name(name: str) -> str:
    """Every character outside A-Z, a-z and 0-9 becomes ``_``, one for one (runs are kept)."""
    return _UNSAFE.sub("_", name)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its warehouse-safe form; raise on a collision."""
    names = [safe_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ColumnNameCollision(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)
