"""Exact n-gram Jaccard join by T-occurrence search.

Two documents link when their sets of 5-word shingles overlap by 75 % of their union. The
join narrows the corpus in exact steps before it compares anything:

1. A document can only link if at least three quarters of its shingles stand in other
   documents. Half of all shingles, picked by hash, are dealt into buckets and counted; the
   other half may all be missing, which the bound allows for.
2. Equal sets are kept once.
3. Linked sets share one of their rarest shingles (the prefix), by exact counts over the
   sets that are left. Sets joined through such shingles form clusters; no link leaves a
   cluster.
4. In each cluster every set asks an inverted index for the sets that hold enough of its
   shingles: the short lists are merged by counting, and only sets that could still reach
   the required overlap are looked up in the long lists by binary search (DivideSkip).

Shingles travel packed: a chunk of documents sends one row to each bucket and gets one row
back, so neither their number nor very common shingles make many rows.
"""

from __future__ import annotations

from itertools import count, pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.common import (block_cells, cut, map_groups, map_rows, read_table, text_bytes,
                                   written)
from basketlens.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 75
# Text that a task gathers before it deals out shingles, and text per bucket.
CHUNK_BYTES = 4_000_000
BUCKET_BYTES = 16_000_000
# Shingles per block of a cluster; larger clusters are searched in pairs of blocks.
BLOCK_SHINGLES = 1_500_000
# Shingles per bucket where they are counted exactly.
BUCKET_SHINGLES = 2_000_000
CACHE_WORDS = 400_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * factor
    return x ^ (x >> np.uint64(29))


class Shingler(dict):
    """Turns texts into sorted arrays of 64-bit shingle hashes; remembers word hashes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        n = len(words)
        if n < SHINGLE_WORDS:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=n)] if n else [], np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, n)
        joined = hashes[:n - SHINGLE_WORDS + 1]
        for k in range(1, SHINGLE_WORDS):
            joined = joined * _MIX + hashes[k:n - SHINGLE_WORDS + 1 + k]
        return np.unique(_mixed(joined, _MIX_2))


def _chunk_keys():
    """Keys for the chunks of a task, the same ones if the task runs again."""
    return count(TaskContext.get().partitionId() << 32)


def _edges(shingles: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Where each of ``2 ** bits`` buckets starts and ends in sorted shingles."""
    high = shingles >> np.uint64(64 - bits) if bits else np.zeros(len(shingles), np.uint64)
    return list(pairwise(np.searchsorted(high, np.arange((1 << bits) + 1, dtype=np.uint64)).tolist()))


def _arrays(table: pa.Table, column: str, kind) -> list[np.ndarray | None]:
    return [None if b is None else np.frombuffer(b, kind) for b in table.column(column).to_pylist()]


def _deal(texts, ids, shingler: Shingler, bits: int, chunk: int):
    """Rows for one chunk of documents: a summary of its documents, and the sampled
    shingles by bucket. A shingle that several documents of the chunk hold is counted for
    them at once and sent on only once, so a very common one stays small."""
    sets = [shingler.shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
    half = (every & np.uint64(1)) == 0
    sampled, owner = every[half], owner[half]
    order = np.argsort(sampled, kind="stable")
    sampled, owner = sampled[order], owner[order]
    first = np.append(True, sampled[1:] != sampled[:-1])[:len(sampled)]
    alone = first & np.append(first[1:], True)[:len(first)]
    missing = np.bincount(owner[alone], minlength=len(sets))
    prints = [[int(_mixed(s, m).sum(dtype=np.uint64).view(np.int64)) for s in sets] for m in (_MIX, _MIX_2)]
    yield chunk, chunk % (1 << bits), None, None, None, [np.array(ids, np.int64), sizes, missing, *map(np.array, prints)]
    sent, owner, alone = sampled[first], owner[first], alone[first]
    for bucket, (a, b) in enumerate(_edges(sent, bits)):
        if a < b:
            yield (chunk, bucket, sent[a:b].tobytes(), owner[a:b].tobytes(),
                   np.packbits(alone[a:b]).tobytes(), None)


def _met(table: pa.Table):
    """For one bucket: which documents of a chunk hold a shingle that only other chunks
    hold too, once for each such shingle."""
    parts = _arrays(table, "shingles", np.uint64)
    every = np.sort(np.concatenate([p for p in parts if p is not None] or [np.zeros(0, np.uint64)]))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    rows = zip(table.column("chunk").to_pylist(), parts, _arrays(table, "owners", np.uint16),
               _arrays(table, "alone", np.uint8), table.column("summary"))
    for chunk, shingles, owners, alone, summary in rows:
        if shingles is None:
            yield chunk, None, summary.as_py()
        elif len(twice):
            at = np.minimum(np.searchsorted(twice, shingles), len(twice) - 1)
            found = (twice[at] == shingles) & np.unpackbits(alone)[:len(shingles)].astype(bool)
            if found.any():
                yield chunk, owners[found].tobytes(), None


def _summaries(table: pa.Table) -> dict:
    """For one chunk: its documents, with what no other document holds."""
    about = next(v for v in table.column("summary").to_pylist() if v is not None)
    ids, sizes, missing, h1, h2 = (np.array(v, np.int64) for v in about)
    for owners in _arrays(table, "met", np.uint16):
        if owners is not None:
            missing = missing - np.bincount(owners, minlength=len(ids))
    may_link = (sizes > 0) & (100 * missing <= (100 - PERCENT) * sizes)
    return {"doc_id": ids, "n_shingles": sizes, "h1": h1, "h2": h2, "may_link": may_link}


def summaries(docs: DataFrame) -> DataFrame:
    """Per document: its number of shingles, two hashes of the set, and ``may_link``, which
    is false only if too few of its shingles stand elsewhere."""
    bits = max(0, ceil(log2(max(text_bytes(docs), 1) / BUCKET_BYTES)))

    def start():
        shingler, keys = Shingler(), _chunk_keys()

        def rows(ids, texts):
            chunk, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text or "")
                if size >= CHUNK_BYTES or i - chunk >= 60_000:
                    yield from _deal(texts[chunk:i + 1], ids[chunk:i + 1], shingler, bits, next(keys))
                    chunk, size = i + 1, 0
            if chunk < len(texts):
                yield from _deal(texts[chunk:], ids[chunk:], shingler, bits, next(keys))
        return rows

    dealt = map_rows(docs.where("doc_id is not null").select("doc_id", "text"), start,
                     "chunk long, bucket int, shingles binary, owners binary, alone binary, "
                     "summary array<array<long>>")
    met = map_groups(dealt, ["bucket"], _met, "chunk long, met binary, summary array<array<long>>")
    return map_groups(met, ["chunk"], _summaries, "doc_id long, n_shingles long, h1 long, h2 long, may_link boolean")


def _counted(table: pa.Table):
    """For one bucket: the shingles that more than one set holds, sent back to their chunks
    with the number of these sets."""
    parts, lengths = _arrays(table, "shingles", np.uint64), _arrays(table, "lengths", np.uint16)
    held = [i for i, p in enumerate(parts) if p is not None]
    if held:
        _, which = np.unique(np.concatenate([parts[i] for i in held]), return_inverse=True)
        sums = np.bincount(which, np.concatenate([lengths[i] for i in held]))[which].astype(np.uint32)
        sums = dict(zip(held, np.split(sums, np.cumsum([len(parts[i]) for i in held])[:-1])))
    owners = _arrays(table, "owners", np.uint16)
    for i, (chunk, about) in enumerate(zip(table.column("chunk").to_pylist(), table.column("about").to_pylist())):
        if about is not None:
            yield chunk, None, None, None, about
        elif (keep := sums[i] > 1).any():
            each = np.repeat(keep, lengths[i])
            n = lengths[i][keep]
            yield (chunk, np.repeat(parts[i][keep], n).tobytes(), np.repeat(sums[i][keep], n).tobytes(),
                   owners[i][each].tobytes(), None)


def _prefixes(table: pa.Table) -> dict:
    """For one chunk: the shingles of each set's prefix that other sets hold too. Shingles
    of the set alone are its rarest; the others follow by their counts."""
    ids, sizes = (np.array(v, np.int64) for v in next(v for v in table.column("about").to_pylist() if v))
    shingles, sums, owners = (
        np.concatenate([a for a in _arrays(table, c, kind) if a is not None] or [np.zeros(0, kind)])
        for c, kind in (("shingles", np.uint64), ("sums", np.uint32), ("owners", np.uint16)))
    order = np.lexsort((shingles, sums, owners))
    shingles, owners = shingles[order], owners[order]
    shared = np.bincount(owners, minlength=len(ids))
    rank = np.arange(len(owners)) - np.repeat(np.cumsum(shared) - shared, shared)
    prefix = sizes - (PERCENT * sizes + 99) // 100 + 1
    inside = rank < (prefix - (sizes - shared))[owners]
    return {"shingle": shingles[inside].view(np.int64), "id": ids[owners[inside]]}


def _clusters(sets: DataFrame) -> DataFrame:
    """(id, cluster) of the sets that share a shingle of their prefixes with another."""
    total = sets.agg(F.sum("size")).first()[0] or 1
    bits = max(0, ceil(log2(total / BUCKET_SHINGLES)))

    def start():
        keys = _chunk_keys()

        def rows(ids, blobs):
            at = 0
            while at < len(ids):
                end, size = at, 0
                while end < len(ids) and size < CHUNK_BYTES and end - at < 60_000:
                    size += len(blobs[end])
                    end += 1
                yield from chunk_rows(next(keys), ids[at:end], [np.frombuffer(b, np.uint64) for b in blobs[at:end]])
                at = end
        return rows

    def chunk_rows(chunk, ids, held):
        sizes = np.array([len(s) for s in held])
        yield chunk, chunk % (1 << bits), None, None, None, [np.array(ids), sizes]
        every, owner = np.concatenate(held), np.repeat(np.arange(len(ids), dtype=np.uint16), sizes)
        order = np.argsort(every, kind="stable")
        shingles, first, lengths = np.unique(every[order], return_index=True, return_counts=True)
        owner, first = owner[order], np.append(first, len(owner))
        for bucket, (a, b) in enumerate(_edges(shingles, bits)):
            if a < b:
                yield (chunk, bucket, shingles[a:b].tobytes(), lengths[a:b].astype(np.uint16).tobytes(),
                       owner[first[a]:first[b]].tobytes(), None)

    dealt = map_rows(sets.select("id", "shingles"), start, "chunk long, bucket int, shingles binary, "
                     "lengths binary, owners binary, about array<array<long>>")
    counted = map_groups(dealt, ["bucket"], _counted, "chunk long, shingles binary, sums binary, owners binary, "
                                                      "about array<array<long>>")
    held = cut(map_groups(counted, ["chunk"], _prefixes, "shingle long, id long"))
    least = cut(held.groupBy("shingle").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                .where("least < most").select("shingle", "least"))
    links = held.join(least, "shingle").where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    return components(links.distinct()).select(F.col("node").alias("id"), F.col("component").alias("cluster"))


class OccurrenceIndex:
    """Inverted lists over a block of sets, searched with DivideSkip."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        self.sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(self.n), self.sizes)
        _, lists = np.unique(every, return_inverse=True)
        self.of = np.split(lists, np.cumsum(self.sizes)[:-1])
        # One sorted array of list * n + set holds all lists one after another.
        self.entries = np.sort(lists * self.n + owner)
        self.starts = np.searchsorted(self.entries, np.arange(lists.max() + 2) * self.n)

    def search(self, q: int) -> np.ndarray:
        """The sets linked with set ``q``."""
        size, lists = self.sizes[q], self.of[q]
        need = -(-PERCENT * size // 100)
        lengths = self.starts[lists + 1] - self.starts[lists]
        order = np.argsort(lengths, kind="stable")
        n_long = min(need - 1, int(need / (0.01 * log2(max(lengths.max(), 2)) + 1)))
        short, long = lists[order[:size - n_long]], lists[order[size - n_long:]]
        merged = np.concatenate([self.entries[self.starts[i]:self.starts[i + 1]] for i in short])
        shared = np.bincount(merged % self.n, minlength=self.n)
        possible = (shared >= need - n_long) & (100 * self.sizes >= PERCENT * size) & (
            PERCENT * self.sizes <= 100 * size)
        possible[q] = False
        found = np.flatnonzero(possible)
        if not len(found):
            return found
        total = shared[found]
        for part in np.array_split(long, max(1, len(long) * len(found) // 2_000_000)):
            probes = part[:, None] * self.n + found[None, :]
            at = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            total = total + (self.entries[at] == probes).sum(axis=0)
        return found[100 * total >= PERCENT * (size + self.sizes[found] - total)]


def _search(table: pa.Table):
    """Link the sets of one cell: each set that is linked, with the smallest it is connected
    with here. Sets connected with the largest component need not ask: whatever else links
    with them asks itself."""
    ids = table.column("id").to_pylist()
    if len(ids) < 2:
        return
    index = OccurrenceIndex([np.frombuffer(b.as_py(), np.uint64) for b in table.column("shingles")])
    label = np.arange(len(ids))

    def ask(q):
        for other in np.unique(label[index.search(q)]):
            if other != label[q]:
                label[label == other] = label[q]

    trial = np.unique(np.linspace(0, len(ids) - 1, 8).astype(int))
    for q in trial:
        ask(q)
    main = trial[np.argmax([(label == label[q]).sum() for q in trial])]
    for q in range(len(ids)):
        if label[q] != label[main] and q not in trial:
            ask(q)
    ids = np.array(ids)
    least = np.full(len(ids), ids.max())
    np.minimum.at(least, label, ids)
    for member, smallest in zip(ids.tolist(), least[label].tolist()):
        if member != smallest:
            yield member, smallest


def jaccard_links(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest doc_id that
    links lead to, itself included.

    Documents without words or text have no shingles and link with nothing; with fewer than
    five words the whole text is one shingle. Rows without doc_id are left out. Repeated
    rows each return, with equal results; rows of different texts under one doc_id count as
    one document when links are followed. Other columns are ignored. ``docs`` is read more
    than once and should be a stored table.
    """
    known = cut(summaries(docs))
    keys = ["h1", "h2", "n_shingles"]
    classes = cut(known.where("may_link").groupBy(*keys).agg(F.min("doc_id").alias("id")))
    texts = docs.select("doc_id", "text").join(classes.select(F.col("id").alias("doc_id")), "doc_id")

    def start():
        shingler = Shingler()
        return lambda ids, texts: ((i, s.tobytes(), len(s)) for i, s in zip(ids, map(shingler.shingles, texts)))

    sets = written(map_rows(texts, start, "id long, shingles binary, size long"), "shingles")
    cells = block_cells(sets.join(_clusters(sets), "id"), "cluster", F.col("size"), BLOCK_SHINGLES)
    links = cut(map_groups(cells, ["cluster", "low", "high"], _search, "a long, b long"))
    found = components(links).withColumnRenamed("node", "id")
    named = cut(classes.join(found, "id", "left")
                .select(*keys, F.coalesce("component", "id").alias("component_id")))
    return (known.join(named, keys, "left")
            .select("doc_id", "n_shingles", F.when(F.col("may_link"), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return jaccard_links(read_table(spark, root, "documents"))
