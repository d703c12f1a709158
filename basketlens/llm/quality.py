"""Quality rules with compression bands.

Repetitive text compresses far better than prose of the same length, and encoded or
random data far worse. Each document is compressed whole and again in fixed chunks,
and a ratio outside the band for that length counts against it.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.common import map_rows, read_table

# (bytes from, lowest, highest ratio): short texts hardly compress, long ones share
# more context, so both limits rise with length.
BANDS: tuple[tuple[int, float, float], ...] = (
    (0, 0.0, 3.0), (200, 1.1, 3.0), (500, 1.2, 3.2), (1000, 1.35, 3.5),
    (2000, 1.4, 4.0), (8000, 1.45, 5.0))
CHUNK_BYTES = 2048
MAX_ODD_SHARE = 0.5

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, ratio double, "
          "odd_chunk_share double")

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice, first places included."""
    n = len(words)
    if n < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter(map(seen.setdefault, words, count()), np.int64, n)
    pair = ids[:-1] * n + ids[1:]
    if n >= 2_000_000:  # three numbers below n no longer fit into 64 bits
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair[:-1] * n + ids[2:]
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(window, twice))
    covered = np.zeros(n, bool)
    covered[at] = covered[at + 1] = covered[at + 2] = True
    return int(covered.sum())


def in_band(n_bytes: int, ratio: float, bands=BANDS) -> bool:
    """Whether a compression ratio is usual for a text of ``n_bytes``."""
    low, high = next((lo, hi) for start, lo, hi in reversed(bands) if n_bytes >= start)
    return low <= ratio <= high


def compression(raw: bytes, packer, bands=BANDS, chunk: int = CHUNK_BYTES) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its bytes in chunks outside their band, and
    whether both are acceptable. An empty text has ratio 0 and is not acceptable."""
    if not raw:
        return 0.0, 0.0, False
    ratio = len(raw) / len(packer.compress(raw))
    odd = 0
    if len(raw) > chunk:
        for i in range(0, len(raw), chunk):
            part = raw[i:i + chunk]
            if not in_band(len(part), len(part) / len(packer.compress(part)), bands):
                odd += len(part)
    share = odd / len(raw)
    return ratio, share, in_band(len(raw), ratio, bands) and share <= MAX_ODD_SHARE


def quality_rules(docs: DataFrame, bands=BANDS, chunk: int = CHUNK_BYTES) -> DataFrame:
    """One row per document with its word, symbol and repetition counts and ``kept``.

    Words are runs of anything but ASCII white space. A text with fewer than 50 words,
    or with more than half its words in repeated 3-word windows, fails at once; others
    are judged by their compression ratios. A null text counts as empty and fails.
    Repeated rows are judged one by one; other columns of ``docs`` are ignored.
    """
    def judge(packer, doc_id, text):
        raw = (text or "").encode()
        words = raw.split()
        n = len(words)
        lines = [line for line in raw.split(b"\n") if line.strip()]
        repeats = repeated_words(words)
        failed = n < 50 or 100 * repeats > 50 * n
        ratio, odd, usual = compression(raw, packer, bands, chunk)
        return (doc_id, n, len(text or "") - (len(raw) - len(raw.translate(None, _SPACES))),
                len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
                repeats, failed, usual and not failed, ratio, odd)

    def start():
        packer = zstandard.ZstdCompressor(level=3)
        return lambda ids, texts: (judge(packer, *row) for row in zip(ids, texts))

    return map_rows(docs.select("doc_id", "text"), start, SCHEMA)


def compression_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict for every document of the ``documents`` table."""
    return quality_rules(read_table(spark, root, "documents"))
