"""Column name quoting, so that dots, spaces and backticks in names are treated literally."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(column: Column | str) -> Column:
    """Return the column with this literal name. A ``Column`` is returned unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def cols(columns: Iterable[Column | str]) -> list[Column]:
    """Apply :func:`col` to each of ``columns``."""
    return [col(column) for column in columns]
