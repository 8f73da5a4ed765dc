"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model compiles into a transducer of three parts: the normaliser (blanks to
U+2581, one put first), an arc per piece, and arcs that spell characters without
a piece as bytes. A text is composed with it, and the path of least weight in
the tropical semiring gives the pieces.

For a byte-pair model the weights are those of neighbouring pieces: zero if the
model's merges leave the two apart, infinite if they would join or recut them.
Exactly one path is finite, the one that merging gives, so the composition is
built lazily, longest piece first, and ends with that path.

Where no piece spans two neighbouring characters, the path must pass between
them. Texts are cut there, and each distinct part is solved once per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLANK = "▁"
#: Solved parts and judged pairs of pieces kept by a task.
CACHED = 400_000
#: Characters by which the pieces that can follow are looked up.
START = 4
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class PieceTransducer:
    """Compiled from the bytes of a SentencePiece model file.

    Only byte-pair models with byte fallback and an identity normaliser are
    taken; others raise ValueError rather than give different pieces.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto.FromString(model)
        norm = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or norm.precompiled_charsmap or norm.remove_extra_whitespaces:
            raise ValueError("only byte-pair models with byte fallback and an identity normaliser are supported")
        self.prefix = BLANK if norm.add_dummy_prefix else ""
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.rank = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        #: What each id spells; control pieces spell nothing.
        self.spelt = [bytes([self.byte_of[i]]) if p.type == BYTE else b"" if p.type == CONTROL else p.piece.encode() for i, p in enumerate(proto.pieces)]
        self.inside = {a + b for p in self.ids for a, b in zip(p, p[1:], strict=False)}
        self.split = self._splitter()
        self.known: dict[str, tuple[int, ...]] = {}
        #: By left piece, the right ones judged so far and whether merging leaves the two apart.
        self.apart: dict[str, dict[str, bool]] = {}
        self.judged = 0
        #: Pieces that merging can yield, and the lengths of the longer ones by their first START characters.
        self.arcs = {p for p in self.ids if self._merged(p) == [p]}
        self.longer: dict[str, set[int]] = {}
        for p in self.arcs:
            if len(p) > START:
                self.longer.setdefault(p[:START], set()).add(len(p))
        self.lengths: dict[str, tuple[int, ...]] = {}

    def _splitter(self) -> re.Pattern[str]:
        """Cuts before blanks and around white space that no piece joins to other characters."""
        if any(b == BLANK != a for a, b in self.inside):
            return re.compile(r"(?s).+")
        space = {c for c in "\t\n\v\f\r"}
        space -= {c for a, b in self.inside for c, other in ((a, b), (b, a)) if other not in space and (other != BLANK or c == a)}
        own = "".join(sorted(space)) or BLANK
        return re.compile(f"{BLANK}*[^{BLANK}{own}]+|{BLANK}*[{own}]+|{BLANK}+")

    def _merged(self, text: str) -> list[str]:
        """Joins neighbours, the best-ranked pair first and the leftmost of equals."""
        parts, rank = list(text), self.rank.get
        while len(parts) > 1:
            ranks = [rank(p, inf) for p in map(add, parts, parts[1:])]
            best = min(ranks)
            if best == inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _finite(self, left: str, right: str) -> bool:
        """Whether merging leaves `left` and `right` as neighbours."""
        if self.judged >= CACHED:
            self.apart.clear()
            self.judged = 0
        self.judged += 1
        finite = self._merged(left + right) == [left, right]
        self.apart.setdefault(left, {})[right] = finite
        return finite

    def _lengths(self, start: str) -> tuple[int, ...]:
        """Lengths of the pieces that can stand where a text goes on with `start`, longest first."""
        if len(self.lengths) >= CACHED:
            self.lengths.clear()
        short = [n for n in range(len(start), 0, -1) if start[:n] in self.arcs]
        self.lengths[start] = found = (*sorted(self.longer.get(start, ()), reverse=True), *short)
        return found

    def _path(self, text: str) -> list[int]:
        """The finite path over a part in which all characters have pieces."""
        path, last, at, below = [], "", 0, len(text) + 1
        arcs, lengths = self.arcs, self.lengths
        while at < len(text):
            start, apart = text[at : at + START], self.apart.get(last, {})
            for size in lengths.get(start) or self._lengths(start):
                piece = text[at : at + size]
                if size < below and piece in arcs:
                    if not last:
                        break
                    finite = apart.get(piece)
                    if finite or finite is None and self._finite(last, piece):
                        break
            else:  # a dead end: take the last piece back and try a shorter one
                below = len(path.pop())
                at -= below
                last = path[-1] if path else ""
                continue
            path.append(piece)
            last, below = piece, len(text) + 1
            at += len(piece)
        return list(map(self.ids.__getitem__, path))

    def _part(self, text: str) -> tuple[int, ...]:
        if len(text) > 1 and self.inside.issuperset(map(add, text, text[1:])):
            return tuple(self._path(text))
        ids: list[int] = []
        start = 0
        for i in range(1, len(text) + 1):
            if i == len(text) or text[i - 1 : i + 1] not in self.inside:
                piece = text[start:i]
                if piece in self.ids and len(piece) == 1:
                    ids.append(self.ids[piece])
                elif len(piece) == 1:
                    ids += [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
                else:
                    ids += self._path(piece)
                start = i
        return tuple(ids)

    def normalise(self, text: str) -> str:
        return self.prefix + text.replace(" ", BLANK) if text else ""

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text; none for null or empty."""
        out: list[int] = []
        known = self.known
        for part in self.split.findall(self.normalise(text or "")):
            ids = known.get(part)
            if ids is None:
                if len(known) >= CACHED:
                    known.clear()
                ids = self._part(part)
                if len(part) < 64:
                    known[part] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`: the inverse of `encode`. Malformed bytes become U+FFFD."""
        text = b"".join(map(self.spelt.__getitem__, ids)).decode("utf-8", "replace").removeprefix(self.prefix)
        return text.replace(BLANK, " ")


_compiled: dict[bytes, PieceTransducer] = {}


def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, kept with its solved parts for later tasks of this process."""
    if model not in _compiled:
        _compiled.clear()
        _compiled[model] = PieceTransducer(model)
    return _compiled[model]


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, token_ids, round_trip) for every row of `docs`.

    `round_trip` tells whether the ids decode to the text; it is false only for
    texts that hold U+2581 themselves, which the model cannot tell from a blank.
    Null and empty texts have no ids. Other columns are neither read nor
    returned; repeated rows are encoded each.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = transducer(model)
        for b in batches:
            for i in range(0, len(b), 500):
                part = b.iloc[i : i + 500]
                ids = [own.encode(t) for t in part["text"]]
                same = [own.decode(x) == (t or "") for x, t in zip(ids, part["text"], strict=True)]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "n_tokens": [len(x) for x in ids], "token_ids": [np.array(x, np.int32) for x in ids], "round_trip": same}
                )

    return docs.select("doc_id", "text").mapInPandas(apply, "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) for rows of (doc_id, token_ids); null ids give an empty text."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = transducer(model)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "text": [own.decode([] if ids is None else list(ids)) for ids in b["token_ids"]]})

    return encoded.select("doc_id", "token_ids").mapInPandas(apply, "doc_id long, text string")
