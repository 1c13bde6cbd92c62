"""Byte-level BPE token IDs of texts, and the texts of token IDs.

Byte-level tokenizers never merge across the space before a word, so a text's
IDs are those of its words in a row.  The words of all texts are counted, and
the frequent ones go into a table in which each is encoded once.  Texts are
then encoded by joining the table to their words and putting the IDs back by
position.  The table has a fixed number of rows, so every task can hold it;
words beyond it are encoded where they occur, once for many texts.  IDs become
text again by joining the table of ID and piece.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

#: Rows of the word table, letters of its longest word, and words beyond the
#: table that a task remembers.
WORDS, LONGEST, REMEMBERED = 1 << 17, 64, 1 << 18
#: The white space of Unicode.  A word is a run of other characters with the
#: single space before it; what other white space there is stays apart.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class Splitter:
    """Splits texts into words that give the text back when joined.  The
    strings of special tokens are words of their own."""

    def __init__(self, tokenizer) -> None:
        names = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def __call__(self, text: str) -> list[str]:
        if not self._special or not self._special.search(text):
            return SPLIT.findall(text)
        # Every second part is a special token.
        parts = self._special.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else SPLIT.findall(part))]


def load_tokenizer(path: str):
    """The tokenizer of a file, for single words on a single thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _counted(batches: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    split, counts = Splitter(load_tokenizer(path)), Counter()

    def repeated() -> pd.DataFrame:
        # Words that many others pass without a second sight are not frequent.
        some = [(w, n) for w, n in counts.items() if n > 1 and len(w) <= LONGEST]
        counts.clear()
        return pd.DataFrame(some, columns=["word", "n"])

    for batch in batches:
        for text in batch.text:
            counts.update(split(text))
            if len(counts) > REMEMBERED:
                yield repeated()
    yield repeated()


class WordTable(dict):
    """Words and their IDs as little-endian unsigned 32-bit numbers.  Words
    beyond the given ones are encoded on first sight and remembered for a
    while."""

    def __init__(self, known: dict[str, bytes], tokenizer) -> None:
        super().__init__(known)
        self._known, self._encode = known, tokenizer.encode

    def __missing__(self, word: str) -> bytes:
        if len(self) > len(self._known) + REMEMBERED:
            self.clear()
            self.update(self._known)
        ids = self[word] = np.array(self._encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return ids


def _encoded_words(batches: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    table = WordTable({}, load_tokenizer(path))
    for batch in batches:
        yield pd.DataFrame({"word": batch.word, "ids": [table[w] for w in batch.word]})


def word_table(texts: DataFrame, tokenizer: str, most: int = WORDS) -> DataFrame:
    """``word, ids`` for the most frequent words of ``texts``, at most
    ``most`` of them; equally frequent words are in or out together."""
    counts = materialize(texts.mapInPandas(lambda it: _counted(it, tokenizer), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    # Frequencies in eighths of a doubling: a few hundred rows at any size.
    step = F.floor(8 * F.log2("n"))
    rows = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.col("step").desc()).collect()
    held, lowest = 0, None
    for row in rows:
        held += row.words
        if held > most:
            break
        lowest = row.step
    frequent = counts.where(F.lit(False) if lowest is None else step >= lowest).select("word")
    return frequent.mapInPandas(lambda it: _encoded_words(it, tokenizer), "word string, ids binary")


def _in_portions(rows: Iterator[tuple], columns: list[str], size: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """Frames of rows whose last values hold about ``size`` characters."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[-1])
        if total > size or len(held) == 10_000:
            yield pd.DataFrame(held, columns=columns)
            held, total = [], 0
    yield pd.DataFrame(held, columns=columns)


def _encoded(batches: Iterator[pd.DataFrame], path: str, known: dict[str, bytes]) -> Iterator[pd.DataFrame]:
    tokenizer = load_tokenizer(path)
    split, table = Splitter(tokenizer), WordTable(known, tokenizer)
    rows = ((i, b"".join(map(table.__getitem__, split(t)))) for batch in batches for i, t in zip(batch.doc_id, batch.text))
    return _in_portions(rows, ["doc_id", "ids"])


def encode_texts(docs: DataFrame, tokenizer: str, most: int = WORDS) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id, text``): the token
    IDs of the text as little-endian unsigned 32-bit numbers, without added
    special tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file that executors
    can read.  Null and empty texts have no IDs, rows that repeat are encoded
    each, and an empty table gives an empty result."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = {r.word: bytes(r.ids) for r in word_table(texts.select("text"), tokenizer, most).collect()}
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(lambda it: _encoded(it, tokenizer, known), f"doc_id {id_type}, ids binary")


def pieces(tokenizer: str) -> np.ndarray:
    """The bytes of every token ID.  In a byte-level vocabulary printable
    characters stand for their own bytes and those from U+0100 for the others."""
    own = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    vocabulary = load_tokenizer(tokenizer).get_vocab()
    out = np.full(max(vocabulary.values(), default=-1) + 1, b"", object)
    for token, i in vocabulary.items():
        out[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return out


def _decoded(batches: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    table = pieces(path)

    def text(ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4")
        return b"".join(table[numbers[numbers < len(table)]].tolist()).decode("utf-8", "replace")

    rows = ((i, ids, text(ids or b"")) for batch in batches for i, ids in zip(batch.doc_id, batch.ids))
    return _in_portions(rows, ["doc_id", "ids", "text"])


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``encoded`` (``doc_id, ids``).

    IDs without a piece are skipped, bytes that are no UTF-8 become U+FFFD,
    and null IDs give an empty text."""
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(lambda it: _decoded(it, tokenizer), f"doc_id {id_type}, ids binary, text string")
