"""Grouping spelling variants of words with a permuterm index.

A permuterm index holds every rotation of every word, with a mark at the
word's end.  Turned so that the edited letter comes last, two words that
differ in one letter share all of the rotation before it, and a word that
lacks the letter is that shared part itself.  Rotations that agree up to the
last letter therefore lie next to each other in the sorted index, and one
scan over them finds all words at one inserted, deleted or replaced letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

#: Letters of Latin-1 and below; only A-Z have a lower case here.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = r"[a-z\u00C0-\u00FF]"
#: Marks the end of a word in its rotations; no letter.
END = "$"
#: Shared parts longer than this are stored as digests, so the index of a
#: word grows with its length and not with the square of it.
LONGEST = 64
PRIME, BASE = (1 << 127) - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835


def corpus_words(docs: DataFrame, misspelt: int | None = None, least: int = 5, occurrences: int = 3) -> DataFrame:
    """``word, n``: the words of at least ``least`` letters that occur at
    least ``occurrences`` times in the ``text`` of ``docs``.

    ``misspelt`` makes one in so many words lose a letter, chosen by a
    checksum of ``doc_id`` and word; it serves to measure how well variants
    are found.  Null texts have no words."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTER + "{%d,}" % least), F.lit(0))).alias("word"))
    if misspelt:
        check = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word"))
        runs = runs.select("word", check.alias("_check")).withColumn("_at", (F.col("_check") % F.length("word")).cast("int"))
        shorter = F.concat(F.substring(F.col("word"), F.lit(1), F.col("_at")), F.substring(F.col("word"), F.col("_at") + 2, F.length("word")))
        runs = runs.select(F.when(F.col("_check") % misspelt == 0, shorter).otherwise(F.col("word")).alias("word"))
    return runs.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= least) & (F.col("n") >= occurrences))


def rotations(word: str) -> Iterator[tuple[str, bool, bool]]:
    """``part, whole, first`` for each rotation of a marked word: the part
    that near words share; whether that is all of the rotation, to which near
    words add a letter, or all but the last letter; and whether taking that
    letter out gives a word that no letter before it gives."""
    n = len(word)
    sums, powers = [0], [1]
    if n >= LONGEST:
        # Digests of all beginnings give those of any beginning and end.
        for letter in word:
            sums.append((sums[-1] * BASE + ord(letter) + 1) % PRIME)
            powers.append(powers[-1] * BASE % PRIME)

    def part(before: int, after: int) -> str:
        if n - after + len(END) + before <= LONGEST:
            return word[after:] + END + word[:before]
        end = (sums[n] - sums[after] * powers[n - after]) % PRIME
        return xxhash.xxh3_128_hexdigest(b"%d %d %d %d" % (before, n - after, sums[before], end))

    for i in range(n + 1):
        yield part(i, i), True, False
    for i in range(n):
        yield part(i, i + 1), False, not i or word[i - 1] != word[i]


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["part", "id", "n", "whole", "first"]
    for batch in batches:
        rows = []
        for word, *known in zip(batch.word, batch.id, batch.n):
            for part, whole, first in rotations(word):
                rows.append((part, *known, whole, first))
                if len(rows) == 100_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)


def _emitted(members: Column) -> Column:
    """What every rotation of a group learns from the others: how many near
    words it adds, and the most frequent of them.  The most frequent member
    comes first."""
    edited = F.size(F.filter(members, lambda m: ~m["whole"]))
    removable = F.size(F.filter(members, lambda m: m["first"]))

    def learns(m: Column, i: Column) -> Column:
        # Words that lack a letter are met once for each of a run of equal
        # letters, and counted with the first.
        near = F.when(m["whole"], removable).otherwise(edited - 1 + F.when(m["first"], F.size(members) - edited).otherwise(0))
        best = F.when(i == 0, F.get(members, 1)).otherwise(F.get(members, 0))
        return F.struct(m["id"].alias("id"), near.alias("near"), F.struct(best["less"].alias("less"), best["id"].alias("id")).alias("best"))

    return F.transform(members, learns)


def near_words(numbered: DataFrame) -> DataFrame:
    """``id, n_near, best_id, best_n`` for the ``id, word, n`` rows that have
    near words; of equally frequent ones the smallest ID is best.

    Rotations are dealt by the part they share.  A group has at most one
    member for each letter and one without, so no group grows with the input."""
    index = numbered.select("id", "word", "n").mapInPandas(_index, "part string, id long, n long, whole boolean, first boolean")
    member = F.struct((-F.col("n")).alias("less"), "id", "whole", "first")
    groups = index.groupBy("part").agg(F.sort_array(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    learnt = groups.select(F.inline(_emitted(F.col("members"))))
    best = F.min("best")
    return learnt.groupBy("id").agg(F.sum("near").alias("n_near"), best["id"].alias("best_id"), (-best["less"]).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root``: where following ``id, form`` ends.  Each round doubles
    the steps taken, and frequencies double with each step, so a few rounds
    reach every end."""
    roots = materialize(forms.select("id", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        moved = materialize(roots.join(onward, "root", "left"))
        if moved.where("_next is not null").isEmpty():
            return roots
        roots = moved.select("id", F.coalesce("_next", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words``
    (``word, n``).

    Two words are near when one inserted, deleted or replaced letter turns one
    into the other.  A word's form is its most frequent near word, the
    smallest of equally frequent ones, if that occurs at least ``times`` as
    often as the word (at least 2), else null; its root is where following
    the forms ends, the word itself without one.  Words must be unique; rows
    without a word are left out, and an empty table gives an empty result."""
    # Numbers in the order of the words stand for them from here on.
    numbered = materialize(words.where("word is not null").orderBy("word").select("word", "n", F.monotonically_increasing_id().alias("id")))
    near = materialize(near_words(numbered))
    has_form = F.col("best_n") >= times * F.col("n")
    known = materialize(
        numbered.join(near, "id", "left").select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best_id")).alias("form"), F.when(has_form, F.col("best_n")).alias("form_n"),
        )
    )
    roots = _roots(known.where("form is not null"))
    names = numbered.select(F.col("id").alias("_named"), F.col("word").alias("name"))
    changed = (
        known.where("form is not null").join(roots, "id")
        .join(names.withColumnsRenamed({"_named": "form", "name": "form_word"}), "form")
        .join(names.withColumnsRenamed({"_named": "root", "name": "root_word"}), "root")
        .select("word", F.col("form_word").alias("form"), F.col("root_word").alias("root"), "n", "n_near", "form_n")
    )
    alone = known.where("form is null").select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near", "form_n")
    return changed.unionByName(alone)
