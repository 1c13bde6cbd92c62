"""Finding personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  A word can reveal one of them as well: where a name stands in
the same texts as an address again and again and hardly anywhere else, removing the
address alone protects nobody.  Following the information-theoretic view of
disclosure (Sanchez and Batet, "C-sanitized", 2016), a word reveals an item
when their pointwise mutual information comes close to the information that
the item itself carries, both estimated from how often they occur in the
corpus: in how many different texts.  Such words are marked wherever they
stand in a text with the item they reveal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

#: The form of each kind of item.  Quantifiers that need no second try are
#: possessive, and a match starts at the start of its run of characters or
#: where the last one ended, so long runs are read once.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for an item of the kind to be in it.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
LETTER = r"[\p{L}\p{M}]"
TERM = LETTER + "++"
SPAN = "array<struct<start:int,end:int,value:string>>"


def _found(text: Column, form: str | Column) -> Column:
    """All matches with their code point positions.  The text between the
    matches gives the distance from one to the next."""
    matches = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    between = F.split(text, form, -1)
    pairs = F.arrays_zip(matches.alias("m"), F.slice(between, 1, F.size(matches)).alias("b"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        first = done["at"] + F.length(pair["b"])
        last = first + F.length(pair["m"])
        span = F.struct(first.alias("start"), last.alias("end"), pair["m"].alias("value"))
        return F.struct(last.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, start, add, lambda done: done["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        def small(part: Column) -> Column:
            number = F.ltrim(part, F.lit("0"))
            return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))

        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
            doubled = digit * 2
            return total + F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

        checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_items(text: Column) -> Column:
    """The items of every kind in a text as ``start, rank, end, kind, value``,
    by start and then kind."""
    kinds = []
    for rank, (kind, form) in enumerate(FORMS.items()):
        spans = F.when(text.rlike(HINTS[kind]), _found(text, form)).otherwise(F.array().cast(SPAN))
        kinds.append(_labelled(spans, kind, rank))
    return F.sort_array(F.concat(*kinds))


def _labelled(spans: Column, kind: str, rank: int) -> Column:
    """The valid ones among the matches of one kind."""
    return F.transform(
        F.filter(spans, lambda s: _valid(kind, s["value"])),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
        ),
    )


def _replaced(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """The text with a label in place of every span.  Spans come by start and
    may overlap; a label is made from the span and the end of those before."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        parts = F.concat(done["parts"], F.array(before, label(span, done["at"])))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    whole = F.aggregate(spans, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _blanked(text: Column, items: Column) -> Column:
    """The text with blanks for its items; all positions stay."""
    return _replaced(text, items, lambda s, at: F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0))))


def _words_outside(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, words``: the words of every text outside its items.  Only
    texts with items are looked up; the others are read as they are."""
    items = found.where(F.size("items") > 0).select(F.col("doc_id").alias("_found"), "items")
    blanked = F.when(F.col("items").isNull(), F.col("text")).otherwise(_blanked(F.col("text"), F.col("items")))
    held = texts.join(items, F.col("doc_id") == F.col("_found"), "left").select("doc_id", blanked.alias("text"))
    return held.select("doc_id", F.regexp_extract_all("text", F.lit(TERM), F.lit(0)).alias("words"))


def revealing_words(texts: DataFrame, found: DataFrame, share: float, support: int) -> DataFrame | None:
    """``doc_id, forms``: the words, as written, whose mutual information with
    an item of the same text is at least ``share`` of the item's own
    information, in at least ``support`` different texts.  Equal texts count
    once, under their least ID.  None if no item is in enough texts.

    Words are counted straight from the texts, and kept only for texts that
    hold an item of which there are enough."""
    repeated = found.groupBy("text_key").agg(F.min("doc_id").alias("_kept"), F.count("*").alias("_n")).where("_n > 1")
    copies = materialize(found.select("doc_id", "text_key").join(repeated, "text_key").where("doc_id > _kept").select("doc_id"))
    once = found.join(copies, "doc_id", "left_anti")
    n = once.count()
    places = materialize(
        once.where(F.size("items") > 0).select("doc_id", F.explode("items").alias("i"))
        .select("doc_id", F.concat_ws(":", "i.kind", F.lower("i.value")).alias("item")).distinct()
    )
    known = materialize(places.groupBy("item").agg(F.count("*").alias("n_item")).where((F.col("n_item") >= support) & (F.col("n_item") < n)))
    most = known.agg(F.max("n_item")).first()[0]
    if most is None:
        return None

    def reach(n_item: Column) -> Column:
        """No word in more texts than this can reveal the item."""
        return n * F.pow(n_item / n, F.lit(share)) * (1 + 1e-9)

    held = materialize(places.join(known, "item"))
    with_items = _words_outside(texts.join(held.select("doc_id").distinct(), "doc_id", "left_semi"), found)
    near = materialize(with_items.select("doc_id", F.explode(F.array_distinct("words")).alias("word")).withColumn("term", F.lower("word")))
    # A word that is not in enough texts with items reveals none of them.
    wanted = materialize(near.select("doc_id", "term").distinct().groupBy("term").agg(F.count("*").alias("_n")).where(F.col("_n") >= support).select("term"))
    every = _words_outside(texts.join(copies, "doc_id", "left_anti"), found)
    terms = every.select(F.explode(F.array_distinct(F.transform("words", F.lower))).alias("term")).join(wanted, "term", "left_semi")
    spread = materialize(terms.groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") <= reach(F.lit(most))))
    pairs = materialize(held.join(near.join(spread, "term"), "doc_id").where(F.col("n_term") <= reach(F.col("n_item"))))
    key = ["item", "n_item", "term", "n_term"]
    together = pairs.select("doc_id", *key).distinct().groupBy(*key).agg(F.count("*").alias("n_both")).where(F.col("n_both") >= support)
    mutual = F.ln(F.col("n_both") * F.lit(float(n)) / (F.col("n_item") * F.col("n_term")))
    revealing = materialize(together.where(mutual >= share * F.ln(F.lit(float(n)) / F.col("n_item"))).select("item", "term"))
    return materialize(pairs.join(revealing, ["item", "term"]).groupBy("doc_id").agg(F.collect_set("word").alias("forms")))


def personal_data(
    docs: DataFrame, share: float = 0.9, support: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, items, terms``, arrays of
    ``start, rank, end, kind, value`` with code point positions, ends
    exclusive.

    ``items`` are found by their form alone.  A null text is empty and an
    empty table gives an empty result.  IDs must be unique."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = materialize(texts.select("doc_id", F.md5("text").alias("text_key"), base_items(F.col("text")).alias("items")))
    revealing = revealing_words(texts, found, share, support)
    if revealing is None:
        return found.select("doc_id", "items", F.lit(None).cast(found.schema["items"].dataType).alias("terms"))
    form = F.concat(F.lit(f"(?<!{LETTER})(?:"), F.array_join("forms", "|"), F.lit(f")(?!{LETTER})"))
    marked = texts.join(found.join(revealing, "doc_id"), "doc_id").select(
        "text_key", form.alias("form"), _blanked(F.col("text"), F.col("items")).alias("text")
    )
    terms = F.transform(_found(F.col("text"), F.col("form")), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), s["end"].alias("end"), F.lit("term").alias("kind"), F.lower(s["value"]).alias("value")
    ))
    per_text = materialize(marked.select("text_key", terms.alias("terms")))
    return found.join(per_text, "text_key", "left").select("doc_id", "items", "terms")


def sanitized(docs: DataFrame, found: DataFrame, remove: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans that ``personal_data`` ``found`` in them
    replaced by their kind, such as ``[email]``, or removed."""
    none = F.array().cast(found.schema["items"].dataType)
    spans = found.select(F.col("doc_id").alias("_found"), F.sort_array(F.concat("items", F.coalesce("terms", none))).alias("_spans"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))

    def label(span: Column, at: Column) -> Column:
        return F.lit("") if remove else F.when(span["start"] >= at, F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")

    text = _replaced(F.col("_row")[text_col], F.col("_spans"), label)
    joined = rows.join(spans, F.col("_row")[id_col] == F.col("_found"), "left")
    return joined.select(F.col("_row").withField(f"`{text_col}`", text).alias("_row")).select("_row.*")
