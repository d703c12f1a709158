"""Removal of repeated passages with suffix arrays.

Every byte that a 50-byte string covers is removed if the string also starts in a document
with a smaller id. The corpus is compared in three steps:

1. Each 50-byte window has an anchor: the 16-byte string in it with the smallest hash.
   Equal windows have equal anchors, so only windows whose anchor stands in two documents
   can repeat. Anchors, about one in nineteen bytes, are dealt into buckets and counted,
   each once per part of the corpus.
2. The passages around such anchors go to shards by anchor, each different passage of a
   chunk of documents once. A shard sorts its suffixes by Larsson-Sadakane refinement and
   takes common prefixes of neighbours; strings of 50 equal bytes get the smallest id.
   Shards of one bucket are merged by binary search.
3. The repeated runs return to their documents and are cut out.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import map_groups, read_table, table_maker, text_bytes

LENGTH = 50
ANCHOR = 16
# Text per part of the corpus and text looked at together, text per bucket of anchors and
# of passages, and bytes of different passages per suffix array.
PART_BYTES = 4_000_000
CHUNK_BYTES = 1_500_000
ANCHOR_BUCKET_BYTES = 32_000_000
PASSAGE_BUCKET_BYTES = 8_000_000
SHARD_BYTES = 1_000_000

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                   0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def window_anchors(data: np.ndarray) -> np.ndarray:
    """For each 50-byte window of ``data``, the hash of its anchor."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    h, width = (data.astype(np.uint64) + np.uint64(1)) * _FACTORS[0], 1
    while width < ANCHOR:  # hashes of strings twice as long from two neighbours
        left = h[:-width] * _FACTORS[width.bit_length()]
        h = (left ^ (left >> np.uint64(29))) + h[width:]
        width *= 2
    h = (h ^ (h >> np.uint64(32))) * _FACTORS[1]
    h ^= h >> np.uint64(31)
    span, width = LENGTH - ANCHOR + 1, 1
    while width * 2 <= span:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    if width < span:
        h = np.minimum(h[:len(h) - (span - width)], h[span - width:])
    return h * _FACTORS[2]  # the smallest hashes are all low; this spreads them over the buckets


class Chunk:
    """Some documents laid end to end, with the anchors of the windows inside each."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        raw = [(t or "").encode() for t in texts]
        sizes = np.array([len(r) for r in raw])
        self.ids = np.array(ids, np.int64)
        self.begins = np.cumsum(sizes) - sizes
        self.data = b"".join(raw)
        self.anchors = window_anchors(np.frombuffer(self.data, np.uint8))
        n = len(self.anchors)
        owner = np.repeat(np.arange(len(raw)), sizes)
        self.owner = owner[:n]
        self.inside = self.owner == owner[LENGTH - 1:LENGTH - 1 + n]

    def runs(self, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end windows of runs with one anchor, over the kept windows."""
        if not len(keep):  # under 50 bytes in all
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keep = keep & self.inside
        edge = np.append(True, (self.anchors[1:] != self.anchors[:-1]) | (self.owner[1:] != self.owner[:-1])
                         | (keep[1:] != keep[:-1]))
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(keep))
        return starts[keep[starts]], ends[keep[starts]]


def chunks(ids, texts, limit: int = CHUNK_BYTES):
    """Cut documents into runs with about ``limit`` characters of text each."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit or i + 1 == len(texts):
            yield ids[at:i + 1], texts[at:i + 1]
            at, size = i + 1, 0


def _short(anchors: np.ndarray) -> np.ndarray:
    """The low 32 bits of anchors. Within a bucket of fixed size they hardly ever meet by
    chance, and then only cost a needless comparison."""
    return anchors.astype(np.uint32)


def _deal_anchors(part: int, table: pa.Table, bits: int):
    """Anchors of one part of the corpus by bucket, each once, with a bit that says whether
    a single document of the part holds it."""
    every, owners, at = [], [], 0
    for ids, texts in chunks(table.column("doc_id").to_pylist(), table.column("text").to_pylist()):
        chunk = Chunk(ids, texts)
        starts, _ = chunk.runs(np.ones(len(chunk.anchors), bool))
        every.append(chunk.anchors[starts])
        owners.append(chunk.owner[starts] + at)
        at += len(ids)
    anchors, owner = np.concatenate(every), np.concatenate(owners)
    order = np.lexsort((owner, anchors))
    anchors, owner = anchors[order], owner[order]
    first = np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)]
    begins = np.flatnonzero(first)
    # Owners are in order, so an anchor has one document if its first and last are equal.
    alone = owner[begins] == owner[np.append(begins[1:], len(anchors))[:len(begins)] - 1]
    anchors = anchors[first]
    bucket = (anchors >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(anchors), np.int64)
    edges = np.searchsorted(bucket, np.arange((1 << bits) + 1)).tolist()
    for b, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        if lo < hi:
            yield b, part, _short(anchors[lo:hi]).tobytes(), np.packbits(alone[lo:hi]).tobytes()


def _repeated_anchors(table: pa.Table):
    """(part, anchors) for the anchors of one bucket that stand in two documents."""
    rows = []
    for part, held, alone in zip(*(table.column(c).to_pylist() for c in ("part", "anchors", "alone"))):
        anchors = np.frombuffer(held, np.uint32)
        rows.append((part, anchors, np.unpackbits(np.frombuffer(alone, np.uint8))[:len(anchors)].astype(bool)))
    once = np.sort(np.concatenate([np.unique(anchors) for _, anchors, _ in rows]))
    twice = np.unique(once[1:][once[1:] == once[:-1]])
    for part, anchors, alone in rows:
        found = ~alone
        if len(twice):
            at = np.minimum(np.searchsorted(twice, anchors), len(twice) - 1)
            found |= twice[at] == anchors
        if found.any():
            yield part, anchors[found].tobytes()


def suffix_array(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Start places of all suffixes in order of their first ``depth`` bytes or more, by
    Larsson-Sadakane refinement: groups that are still equal after h bytes are sorted by
    the ranks of the suffixes h bytes further on, which doubles h."""
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.zeros(n + depth * 2, np.int64)  # places past the end rank 0
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    h = 8
    while h < depth:
        group = rank[order]
        equal = np.zeros(n, bool)
        equal[1:] = group[1:] == group[:-1]
        equal[:-1] |= equal[1:]
        at = np.flatnonzero(equal)
        if not len(at):
            break
        suffixes = order[at]
        key = group[at] * (n + 1) + rank[suffixes + h]
        by = np.argsort(key, kind="stable")
        order[at] = suffixes[by]
        key = key[by]
        new = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        # A new group's rank is the place of its first suffix.
        rank[order[at]] = at[first] + 1
        h *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it, up
    to ``depth``. The comparison goes on byte by byte for all pairs still equal at once."""
    padded = np.append(data, np.zeros(depth + 1, np.uint8))
    out = np.zeros(len(order), np.int64)
    left = np.arange(1, len(order))
    for h in range(depth):
        left = left[padded[order[left] + h] == padded[order[left - 1] + h]]
        if not len(left):
            break
        out[left] = h + 1
    return out


def shard_strings(passages: list[bytes], least: np.ndarray):
    """The different 50-byte strings of some passages in order, the smallest document that
    holds each, and for every window of every passage the number of its string."""
    data = np.frombuffer(b"\0".join(passages), np.uint8)
    sizes = np.array([len(p) for p in passages])
    begins = np.cumsum(sizes + 1) - sizes - 1
    windows = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(passages)), windows)
    starts = np.repeat(begins - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    number = np.full(len(data), -1)
    number[starts] = np.arange(len(starts))
    order = suffix_array(data)
    order = order[number[order] >= 0]
    new = common_prefixes(data, order) < LENGTH
    string = np.cumsum(new) - 1
    documents = np.full(int(new.sum()), np.iinfo(np.int64).max)
    np.minimum.at(documents, string, least[owner[number[order]]])
    of_window = np.empty(len(starts), np.int64)
    of_window[number[order]] = string
    # UTF-8 has no byte 255, so adding one leaves no zero byte, which numpy would strip.
    heads = order[new]
    keys = (np.lib.stride_tricks.sliding_window_view(data, LENGTH)[heads] + 1).view(f"S{LENGTH}").ravel()
    return keys, documents, of_window


def merge_strings(left, right):
    """Merge two ordered lists of strings with their smallest documents by binary search."""
    (keys, documents), (more, others) = left, right
    at = np.searchsorted(keys, more)
    known = np.zeros(len(more), bool)
    inside = at < len(keys)
    known[inside] = keys[at[inside]] == more[inside]
    documents = documents.copy()
    documents[at[known]] = np.minimum(documents[at[known]], others[known])
    return np.insert(keys, at[~known], more[~known]), np.insert(documents, at[~known], others[~known])


def _deal_passages(ids, texts, repeated: np.ndarray, bits: int):
    """Passages around repeated anchors by bucket. Of equal passages in the chunk only the
    first document's goes on; the others are repeats already."""
    chunk = Chunk(ids, texts)
    anchors = _short(chunk.anchors)
    at = np.minimum(np.searchsorted(repeated, anchors), len(repeated) - 1)
    starts, ends = chunk.runs(repeated[at] == anchors)
    owner = chunk.owner[starts]
    documents, places = chunk.ids[owner], starts - chunk.begins[owner]
    bucket = (chunk.anchors[starts] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros_like(starts)
    order = np.lexsort((starts, documents, bucket))
    seen: dict[bytes, int] = {}
    sent: dict[int, list] = {}
    done = []
    for i, start, end, document, place, b in zip(
            order.tolist(), starts[order].tolist(), ends[order].tolist(), documents[order].tolist(),
            places[order].tolist(), bucket[order].tolist()):
        passage = chunk.data[start:end + LENGTH - 1]
        first = seen.setdefault(passage, document)
        if first < document:
            done.append((document, place, place + len(passage)))
        else:
            sent.setdefault(b, []).append((document, place, passage))
    for b, rows in sent.items():
        documents, places, passages = zip(*rows)
        yield (b, np.array(documents), np.array(places), [len(p) for p in passages], b"".join(passages))
    if done:
        documents, places, stops = zip(*done)
        yield (int(documents[0] % (1 << bits)), np.array(documents), np.array(places), np.array(stops), None)


def _repeated_runs(table: pa.Table) -> dict:
    """Repeated runs of one bucket of passages as (doc_id, start, stop)."""
    out: list[tuple[np.ndarray, ...]] = []
    number: dict[bytes, int] = {}
    documents, places, of = [], [], []
    for i in range(table.num_rows):
        ids, begins, sizes = (table.column(c)[i].values.to_numpy() for c in ("doc_ids", "places", "sizes"))
        if not table.column("passages")[i].is_valid:
            out.append((ids, begins, sizes))
            continue
        joined, at = table.column("passages")[i].as_py(), 0
        for size in sizes.tolist():
            of.append(number.setdefault(joined[at:at + size], len(number)))
            at += size
        documents.append(ids)
        places.append(begins)
    if number:
        documents, places, of = np.concatenate(documents), np.concatenate(places), np.array(of)
        least = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(least, of, documents)
        passages, shards, at, size = list(number), [], 0, 0
        for i, passage in enumerate(passages):
            size += len(passage)
            if size >= SHARD_BYTES or i + 1 == len(passages):
                shards.append(shard_strings(passages[at:i + 1], least[at:i + 1]))
                at, size = i + 1, 0
        merged = shards[0][:2]
        for keys, smallest, _ in shards[1:]:
            merged = merge_strings(merged, (keys, smallest))
        # For every window of every different passage, the smallest document that holds it.
        smallest = np.concatenate([merged[1][np.searchsorted(merged[0], keys)][of_window]
                                   for keys, _, of_window in shards])
        windows = np.array([len(p) for p in passages]) - LENGTH + 1
        first = np.cumsum(windows) - windows
        n = windows[of]
        window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        repeat = smallest[np.repeat(first[of], n) + window] < np.repeat(documents, n)
        edge = np.diff(np.concatenate([[False], repeat, [False]]).astype(np.int8))
        # Runs also part where a passage ends.
        breaks = np.cumsum(n)[:-1]
        cut = breaks[repeat[breaks - 1] & repeat[breaks]]
        starts = np.sort(np.append(np.flatnonzero(edge == 1), cut))
        stops = np.sort(np.append(np.flatnonzero(edge == -1), cut))
        passage = np.repeat(np.arange(len(n)), n)[starts]
        begin = places[passage] + window[starts]
        out.append((documents[passage], begin, begin + (stops - starts) + LENGTH - 1))
    return dict(zip(("doc_id", "start", "stop"), map(np.concatenate, zip(*out))))


def _parts(docs: DataFrame, size: int) -> DataFrame:
    """Texts dealt by doc_id into parts of about ``PART_BYTES`` each."""
    return docs.where("doc_id is not null").select(_part(size), "doc_id", "text")


def _part(size: int) -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ceil(size / PART_BYTES))).alias("part")


def repeated_runs(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, start, stop): byte ranges of documents that repeat a smaller document.
    Ranges may overlap. ``size`` is the number of bytes in all texts."""
    bits = max(0, ceil(log2(size / ANCHOR_BUCKET_BYTES)))
    passage_bits = max(0, ceil(log2(size / PASSAGE_BUCKET_BYTES)))
    # Every step groups the same texts by part, so Spark shuffles them once.
    texts = _parts(docs, size).groupBy("part")
    schema = "bucket int, part long, anchors binary, alone binary"
    rows = table_maker(schema)
    dealt = texts.applyInArrow(lambda key, table: rows(_deal_anchors(key[0].as_py(), table, bits)), schema)
    anchors = map_groups(dealt, ["bucket"], _repeated_anchors, "part long, anchors binary")

    def passages(table, held):
        if table.num_rows and held.num_rows:
            repeated = np.unique(np.concatenate(
                [np.frombuffer(b, np.uint32) for b in held.column("anchors").to_pylist()]))
            for ids, part in chunks(table.column("doc_id").to_pylist(), table.column("text").to_pylist()):
                yield from _deal_passages(ids, part, repeated, passage_bits)

    schema = "bucket int, doc_ids array<long>, places array<long>, sizes array<long>, passages binary"
    passage_rows = table_maker(schema)
    sent = texts.cogroup(anchors.groupBy("part")).applyInArrow(
        lambda table, held: passage_rows(passages(table, held)), schema)
    return map_groups(sent, ["bucket"], _repeated_runs, "doc_id long, start long, stop long")


def cut_runs(raw: bytes, runs) -> tuple[bytes, list[tuple[int, int]]]:
    """``raw`` without the given ranges, and the ranges as maximal separate spans."""
    spans: list[list[int]] = []
    for start, stop in sorted(runs):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    kept, at = [], 0
    for start, stop in spans:
        kept.append(raw[at:start])
        at = stop
    return b"".join([*kept, raw[at:]]), [tuple(s) for s in spans]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: its byte count, removed bytes and spans, and ``kept``, the
    bytes that stay.

    A null text counts as empty. Rows without doc_id are left out; a doc_id should not
    repeat. Cutting may part a character, so ``kept`` is binary. Other columns are ignored.
    """
    def rows(table, found):
        runs: dict[int, list[tuple[int, int]]] = {}
        for doc_id, start, stop in zip(*(found.column(c).to_pylist() for c in ("doc_id", "start", "stop"))):
            runs.setdefault(doc_id, []).append((start, stop))
        for doc_id, text in zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist()):
            raw = (text or "").encode()
            kept, spans = cut_runs(raw, runs.get(doc_id, ()))
            yield doc_id, len(raw), len(raw) - len(kept), len(spans), kept

    size = max(text_bytes(docs), 1)
    found = repeated_runs(docs, size).select(_part(size), "doc_id", "start", "stop").groupBy("part")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    made = table_maker(schema)
    return _parts(docs, size).groupBy("part").cogroup(found).applyInArrow(
        lambda table, found: made(rows(table, found)), schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, all other columns as they
    are. Bytes of a character that a cut has parted go too."""
    def keep(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else cut_runs(t.encode(), zip(a, b))[0].decode(errors="ignore")
                          for t, a, b in zip(texts, starts, stops)], dtype=object)

    found = (repeated_runs(docs, max(text_bytes(docs), 1)).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("runs")))
    # Only texts with something to cut go through Python.
    cut_text = F.pandas_udf(keep, "string")(
        F.when(F.col("runs").isNotNull(), F.col("row.text")), F.col("runs.start"), F.col("runs.stop"))
    text = F.coalesce(cut_text, F.col("row.text"))
    return (docs.select(F.struct("*").alias("row"))
            .join(found, F.col("row.doc_id") == F.col("doc_id"), "left")
            .select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages cost each document of the ``documents`` table."""
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
