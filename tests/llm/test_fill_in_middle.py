"""Rearranged texts against plain slicing, and the exact way back."""

from __future__ import annotations

import hashlib

from basketlens.llm import fill_in_middle as fim


def _expected(key, text):
    """The same cuts by slicing a Python string."""
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_parts_equal_slices_and_come_back(spark):
    # Made-up texts: marks, near marks, regular-expression signs, line ends, wide characters.
    texts = ["", None, "a", "ab", "has <S> inside", "<P", "S><M", "$1 \\ (x) {2}+ \\E \\Q", "\r\n\n ",
             "𝒳é🙂" * 700, "x" * 1023, "y" * 1024, "🙂" * 1025, "word \n" * 50_000]
    rows = [(k, t, "kept") for k in (*range(12), None) for t in texts]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = fim.fill_in_middle(df)
    restored = fim.restore(out["output"], out["form"])
    got = out.select("doc_id", "text", "n", "form", "prefix_units", "middle_units", "output",
                     restored.alias("restored")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:7] == _expected(r.doc_id, r.text), (r.doc_id, (r.text or "")[:20])
        assert r.restored == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_words_as_units(spark):
    df = spark.createDataFrame([(i, "one two  three four") for i in range(40)], "doc_id long, text string")
    marks = fim.Marks("[$p]", "[s]", "[m]")
    out = fim.fill_in_middle(df, unit=r"\S+\s*", marks=marks)
    for r in out.withColumn("back", fim.restore(out["output"], out["form"], marks)).collect():
        assert r.n == 4 and r.back == r.text
        if r.form == "psm":
            prefix = r.output.removeprefix("[$p]").partition("[s]")[0]
            assert len(prefix.split()) == r.prefix_units


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
