"""Header normalisation, key conforming."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Raw key names as the source delivers them, and their conformed names.
KEY_RENAMES = {"household_key": "household_id", "campaign": "campaign_id"}

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalize_name(name: str) -> str:
    """Trim and lower-case a header, turn each run outside [a-z0-9] into one '_'
    and strip outer underscores."""
    return _NON_ALNUM.sub("_", name.strip().lower()).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`.

    Raises ``ValueError`` if a name becomes empty or two names collide, since a
    silent collision would make later selections ambiguous.
    """
    names = [normalize_name(c) for c in df.columns]
    empty = [c for c, n in zip(df.columns, names) if not n]
    if empty:
        raise ValueError(f"headers normalise to an empty name: {empty}")
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    if names == list(df.columns):
        return df
    return df.toDF(*names)


def conform_keys(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename raw key columns to their conformed names; absent names are ignored."""
    renames = KEY_RENAMES if renames is None else renames
    present = {a: b for a, b in renames.items() if a in df.columns}
    clash = [b for b in present.values() if b in df.columns]
    if clash:
        raise ValueError(f"conformed key names already present: {clash}")
    return df.withColumnsRenamed(present) if present else df


def conform(df: DataFrame) -> DataFrame:
    """Normalise headers, then conform key names."""
    return conform_keys(normalize_columns(df))
