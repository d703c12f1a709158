"""Choosing columns by their type or by whether they exist."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

log = logging.getLogger(__name__)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the numeric columns in table order, without those of ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the text columns in table order, without those of ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


def existing_columns(df: DataFrame, wanted) -> list[str]:
    """Those ``wanted`` columns that ``df`` has, in the order asked for; a warning names
    the others."""
    absent = [c for c in wanted if c not in df.columns]
    if absent:
        log.warning("columns not in the table, left out: %s", ", ".join(absent))
    return [c for c in wanted if c in df.columns]
