"""SentencePiece encoding and decoding as a shortest path in a weighted transducer.

Three parts are compiled from a model file: its normaliser (rules that rewrite characters,
and white space that becomes a marker), its pieces, and its byte pieces for characters it
lacks. Composed with an input, the states are places in the normalised text and each arc
leads on by one piece. An arc weighs what the piece costs, the negative of its score, and
the path with the smallest sum is taken (the tropical semiring).

A unigram model needs no more. A model made by merging also forbids some pieces to follow
each other: an arc weighs infinitely much where merging would have joined across the border.
Then one path with a finite sum leads to each place, and it is what merging gives.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from functools import cache
from math import inf

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.common import map_rows, read_table

SPACE = "▁"
# What a Python worker keeps from task to task: words up to a length with their ids, and
# pairs of pieces. Beyond these numbers it starts afresh.
KEPT_WORDS = 500_000
KEPT_LENGTH = 100
KEPT_PAIRS = 1_000_000

SCHEMA = ("doc_id long, n_ids long, n_byte_ids long, ids array<int>, restored boolean")

# Values of the model file's fields.
UNIGRAM, MERGING = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Where the marker follows another character.
_WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


class Normalizer:
    """The rules of a model that rewrite a text before it is cut into pieces."""

    def __init__(self, spec):
        from sentencepiece import SentencePieceNormalizer
        if not spec.escape_whitespaces:
            raise ValueError("models that don't mark white space can't be used")
        self.front = SPACE if spec.add_dummy_prefix else ""
        self.squeeze = spec.remove_extra_whitespaces
        self.rules: dict[str, str] = {}
        if spec.precompiled_charsmap:
            self.rules = dict(SentencePieceNormalizer(normalizer_spec=spec).decompile())
            self.longest = max(map(len, self.rules))
            self.first = re.compile(f"[{''.join(map(re.escape, sorted({k[0] for k in self.rules})))}]")

    def rewrite(self, text: str) -> str:
        """Apply the longest rule that fits at each place, from the left."""
        out, at = [], 0
        for found in self.first.finditer(text):
            start = found.start()
            if start < at:
                continue
            for end in range(start + self.longest, start, -1):
                new = self.rules.get(text[start:end])
                if new is not None:
                    out += text[at:start], new
                    at = min(end, len(text))
                    break
        return "".join([*out, text[at:]])

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self.rules:
            text = self.rewrite(text)
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
            if not text:
                return ""
        return self.front + text.replace(" ", SPACE)


class Transducer:
    """Encodes and decodes with the pieces of a SentencePiece model file.

    Unigram and merging models with byte pieces can be used. Models with pieces of the
    user's own or unused ones, or that mark white space behind words, are refused.
    """

    def __init__(self, path: str):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto
        with open(path, "rb") as f:
            model = ModelProto.FromString(f.read())
        trained, kinds = model.trainer_spec, {p.type for p in model.pieces}
        if (trained.model_type not in (UNIGRAM, MERGING) or trained.treat_whitespace_as_suffix
                or BYTE not in kinds or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError(f"{path}: only plain unigram and merging models with byte pieces can be used")
        self.merging = trained.model_type == MERGING
        self.normalize = Normalizer(model.normalizer_spec)
        self.ids, self.score, self.byte_ids = {}, {}, {}
        self.surface: list[bytes] = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.surface.append(bytes((int(p.piece[1:-1], 16),)))
            elif p.type == NORMAL:
                self.ids[p.piece], self.score[p.piece] = i, p.score
                self.surface.append(p.piece.encode())
            else:
                self.surface.append(b"")
        # Texts part where no piece reaches over.
        whole = any(map(_WORD_START.search, self.ids))
        self.split = (lambda text: [text]) if whole else _WORD_START.split
        # For each beginning of a piece the longest piece in it, or its first character.
        self.longest: dict[str, str] = {}
        for part in sorted({p[:n] for p in self.ids for n in range(1, len(p) + 1)}, key=len):
            self.longest[part] = part if part in self.ids or len(part) == 1 else self.longest[part[:-1]]
        self.packed = {p: struct.pack("<i", i) for p, i in self.ids.items()}
        self.unknown_score = min(self.score.values()) - 10
        self.borders: dict[str, tuple | None] = {}
        self.apart: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.n_pairs = 0
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> tuple[list[str], list[tuple[float, int, int]]]:
        """The pieces left when neighbours are merged, best score first, leftmost on ties,
        and each merge's score, place and the number of parts before it."""
        parts, merges = list(text), []
        while True:
            best, at = -inf, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1], -inf)
                if score > best:
                    best, at = score, i
            if at < 0:
                return parts, merges
            merges.append((best, at, len(parts)))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def border(self, piece: str) -> tuple | None:
        """The parts that stand first and last in ``piece`` while it is merged, each with the
        score of the merge that ends it. None if merging does not lead to this piece;
        empty if scores rise on the way, so that they don't tell the order."""
        if piece not in self.borders:
            left, merges = self.merged(piece)
            known: tuple | None = None
            if len(left) == 1:
                scores = [m[0] for m in merges]
                known = ()
                if scores == sorted(scores, reverse=True):
                    parts, first, last = list(piece), [], []
                    for score, at, n in merges:
                        if at == 0:
                            first.append((parts[0], score))
                        if at == n - 2:
                            last.append((parts[-1], score))
                        parts[at:at + 2] = [parts[at] + parts[at + 1]]
                    known = [*first, (piece, -inf)], [*last, (piece, -inf)]
            self.borders[piece] = known
        return self.borders[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging keeps ``left`` and ``right`` as they are when they meet."""
        before, after = self.border(left), self.border(right)
        if before is None or after is None:
            return False
        if not before or not after:
            return self.merged(left + right)[0] == [left, right]
        i = j = 0
        while True:  # through the pairs of parts that meet at the border, in order of time
            (a, a_until), (b, b_until) = before[1][i], after[0][j]
            joined = self.score.get(a + b, -inf)
            if joined > a_until and joined >= b_until:
                return False
            if a_until == b_until == -inf:
                return True
            if a_until >= b_until:
                i += 1
            else:
                j += 1

    def may_follow(self, left: str, right: str) -> bool:
        """Whether an arc by ``right`` has a finite weight after ``left``, which is empty at
        the start of a word."""
        if self.n_pairs >= KEPT_PAIRS:
            self.apart.clear()
            self.n_pairs = 0
        known = self.stay_apart(left, right) if left else self.border(right) is not None
        self.apart[left][right] = known
        self.n_pairs += 1
        return known

    def longest_piece(self, word: str, at: int) -> str:
        """The longest piece that leads on from a place. A character that is no piece stands
        alone, for its bytes."""
        part = found = word[at]
        end, size = at + 1, len(word)
        while longer := self.longest.get(part):
            found = longer
            if end == size:
                break
            end += 1
            part = word[at:end]
        return found

    def path(self, word: str) -> list[str]:
        """Pieces on the shortest path through one word."""
        return self.finite_path(word) if self.merging else self.cheapest_path(word)

    def cheapest_path(self, word: str) -> list[str]:
        size = len(word)
        sums, last = [0.0] + [inf] * size, [""] * (size + 1)
        for start in range(size):
            piece = self.longest_piece(word, start)
            while piece:
                end, total = start + len(piece), sums[start] - self.score.get(piece, self.unknown_score)
                if total < sums[end]:
                    sums[end], last[end] = total, piece
                piece = self.longest.get(piece[:-1])
        at, out = size, []
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def finite_path(self, word: str) -> list[str]:
        """The path of a merging model. Only one has a finite sum, so the first that is found
        is the shortest. Long pieces are tried first, and no place twice."""
        longest, apart = self.longest, self.apart
        at, size, before, trail, closed = 0, len(word), "", [], set()
        while at < size:
            piece, known = self.longest_piece(word, at), apart[before]
            while True:
                follows = known.get(piece)
                if follows is None:
                    follows = self.may_follow(before, piece)
                if follows and at + len(piece) not in closed:
                    break
                while len(piece) == 1:  # nothing leads on from here
                    closed.add(at)
                    piece = trail.pop()
                    at -= len(piece)
                    before = trail[-1] if trail else ""
                    known = apart[before]
                piece = longest[piece[:-1]]
            trail.append(piece)
            at += len(piece)
            before = piece
        return trail

    def word_ids(self, word: str) -> bytes:
        packed = self.packed
        return b"".join([packed.get(p) or self.character_ids(p) for p in self.path(word)])

    def character_ids(self, character: str) -> bytes:
        return b"".join(struct.pack("<i", self.byte_ids[b]) for b in character.encode())

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit numbers. Words are encoded once each."""
        known, out = self.words, []
        for word in self.split(self.normalize(text)):
            ids = known.get(word)
            if ids is None:
                ids = self.word_ids(word)
                if len(word) <= KEPT_LENGTH:
                    if len(known) >= KEPT_WORDS:
                        known.clear()
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids) -> str:
        """The text of ``ids``: the inverse transducer, without the marker put in front."""
        out = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return out.removeprefix(self.normalize.front).replace(SPACE, " ")


@cache
def transducer(path: str) -> Transducer:
    """The transducer of a model file, one per Python worker."""
    return Transducer(path)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: its piece ids, how many stand for single bytes, and whether
    decoding gives the text back. It does not for a text that holds the marker itself or
    that the model's normaliser rewrites. A null text counts as empty and has no ids;
    repeated rows are encoded each; other columns are ignored. Memory for a text grows
    with its length, most of all with that of its longest word."""
    def start():
        import numpy as np
        model = transducer(model_path)
        is_byte = np.zeros(len(model.surface), bool)
        is_byte[list(model.byte_ids.values())] = True

        def rows(ids, texts):
            for doc_id, text in zip(ids, texts):
                got = np.frombuffer(model.encode(text or ""), "<i4")
                yield (doc_id, len(got), int(is_byte[got].sum()), got,
                       model.decode(got.tolist()) == (text or ""))
        return rows

    return map_rows(docs.select("doc_id", "text"), start, SCHEMA)


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every text of the ``documents`` table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode(read_table(spark, root, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
