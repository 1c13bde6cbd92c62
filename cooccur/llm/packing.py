"""Packing documents into training sequences, best fit decreasing.

Documents are turned into token IDs and cut into full windows and a rest.
Each task sorts its pieces by length, longest first, and places every piece
in the open window with the least room that still takes it; a segment tree
over the possible amounts of room finds that window in logarithmic time.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Ends every document.
END = 0
#: Word encodings kept per process; most words of a text repeat.
CACHE = 300_000
#: Texts turned into Python strings at a time, and bytes of IDs sent at a time.
TEXTS, SENT = 200, 1 << 22
#: The faster tokenizer's stack overflows on about a million white-space
#: characters in a row; texts with runs of this length don't go through it.
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")

#: How byte-level tokenizers of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary:
    printable bytes stand for themselves, the others follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class IrregularSpace(Exception):
    """A space that does not stand alone between two words."""


class Words(dict):
    """Words and their IDs when a single space comes before them."""

    def __init__(self, encoding: object) -> None:
        super().__init__()
        self._encode = encoding.encode_ordinary

    def encoded(self, text: str) -> bytes:
        tokens = self._encode(text)
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise IrregularSpace
        ids = self[word] = self.encoded(" " + word)
        return ids


class Encoder:
    """Token IDs of texts as little-endian unsigned 32-bit numbers.

    Byte-level tokenizers never merge across the space before a word, so
    words are encoded once, with their space, and looked up afterwards.  New
    words go through a faster implementation of the same vocabulary; texts
    that hold a special token's string or a very long run of white space go
    through the tokenizer itself."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        self._path = path
        self._special = [t["content"] for t in held["added_tokens"]]
        alphabet = _alphabet()
        ranks = {bytes(alphabet[c] for c in t): i for t, i in held["model"]["vocab"].items() if t not in self._special}
        self._known = Words(tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}))

    @cached_property
    def _tokenizer(self):
        """Loaded when a text needs it; few do."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self._special) or (len(text) >= LONG_RUN and LONG_SPACE.search(text)):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self._known) > CACHE:
            self._known.clear()
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise IrregularSpace
            return self._known.encoded(first) + b"".join(map(self._known.__getitem__, rest))
        except IrregularSpace:
            return self._known.encoded(text)


def process_encoder(path: str) -> Encoder:
    """The encoder of this Python process.  Workers serve many tasks, and the
    tokenizer library's own registry outlives each of them."""
    from tiktoken.registry import ENCODINGS

    key = "words of " + path
    if key not in ENCODINGS:
        ENCODINGS[key] = Encoder(path)
    return ENCODINGS[key]


def _pieces(batches: Iterator[pa.RecordBatch], path: str, window: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder = process_encoder(path)
    end = np.array([END], "<u4").tobytes()

    def sent(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    rows, held = [], 0
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            some = batch.slice(at, TEXTS)
            for doc_id, text in zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                rows += [(doc_id, s, min(window, n - s), n, ids[4 * s : 4 * (s + window)]) for s in range(0, n, window)]
                held += len(ids)
                if held > SENT:
                    yield sent(rows)
                    rows, held = [], 0
    yield sent(rows)


def token_pieces(docs: DataFrame, tokenizer: str, window: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: the token IDs of every
    document and its end token, cut into pieces of at most ``window``.
    ``tokenizer`` is the path of a byte-level tokenizer file that executors
    can read; ``ids`` holds unsigned 32-bit little-endian numbers."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType
    fields = {"doc_id": to_arrow_type(id_type), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}
    return texts.mapInArrow(
        lambda it: _pieces(it, tokenizer, window, pa.schema(fields)),
        f"doc_id {id_type.simpleString()}, start long, length long, doc_tokens long, ids binary",
    )


class OpenWindows:
    """Windows by the room left in them, with the tightest fit on demand."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._filled = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        at = self._leaves + room
        while at:
            self._filled[at] += change
            at //= 2

    def add(self, window: int, room: int) -> None:
        if room:
            self._windows[room].append(window)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least
        ``length``, and that room."""
        at = self._leaves + length
        if not self._filled[at]:
            # Up to the first subtree on the right that is filled, then down.
            while at > 1 and (at % 2 or not self._filled[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self._leaves:
                at = 2 * at if self._filled[2 * at] else 2 * at + 1
        room = at - self._leaves
        self._count(room, -1)
        return self._windows[room].pop(), room


def _placed(lengths: Iterator[pa.Array], window: int) -> Iterator[pa.Array]:
    """Places pieces that arrive longest first; memory holds open windows."""
    sequence = TaskContext.get().partitionId() << 40
    open_windows = OpenWindows(window)
    for batch in lengths:
        at, offset = [], []
        for length in batch.to_pylist():
            found = open_windows.take(length)
            if found is None:
                found = sequence, window
                sequence += 1
            at.append(found[0])
            offset.append(window - found[1])
            open_windows.add(found[0], found[1] - length)
        yield pa.StructArray.from_arrays([pa.array(at, pa.int64()), pa.array(offset, pa.int64())], ["sequence_id", "offset"])


def pack(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """``pieces`` (with ``doc_id, start, length`` and any other columns) and
    ``sequence_id, offset``: where each piece lies.

    Offsets of a sequence follow each other without gaps from 0.  Every task
    packs the pieces dealt to it, so at most the last few windows of a task
    stay partly empty.  Repeated pieces are placed each on their own.  Only
    the lengths go to Python; token IDs stay where they are."""

    def place(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _placed(lengths, window)

    # A place depends on the pieces before it, so their order must be kept.
    placed = F.arrow_udf(place, "sequence_id long, offset long").asNondeterministic()
    return (
        pieces.repartition(F.xxhash64("doc_id", "start"))
        .sortWithinPartitions(F.col("length").desc(), "doc_id", "start")
        .withColumn("_at", placed("length"))
        .select(*pieces.columns, "_at.sequence_id", "_at.offset")
    )


def packed_documents(docs: DataFrame, tokenizer: str, window: int = 1024) -> DataFrame:
    """Every document as token pieces with their place in the sequences.  A
    null text is an empty document of one end token; an empty table gives no
    pieces."""
    return pack(token_pieces(docs, tokenizer, window), window)
