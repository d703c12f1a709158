"""Row-set comparison of two DataFrames with a tolerance for doubles."""

from __future__ import annotations



from oracle import _key, _norm, _same


def rows_of(df, columns=None):
    cols = list(columns or df.columns)
    pdf = df.select(*cols).toPandas()
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)),
                  key=_key)


def assert_same_rows(got, expected, rel: float = 1e-9) -> None:
    """Assert both DataFrames hold the same multiset of rows over ``got``'s columns."""
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, expected.columns)
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for gr, er in zip(g, e):
        assert all(_same(x, y, rel) for x, y in zip(gr, er)), f"{gr} != {er}"



