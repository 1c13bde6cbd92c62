"""Language identification by Bayesian evidence fusion.

The language of a text is judged from the text itself, from the language its
markup declares, from the suffix of its address and from what its host
usually publishes.  A byte trigram model gives the likelihood of the text.
How reliable declarations and suffixes are is learned by counting them
against the languages that the texts alone suggest, and the prior of a host
is its own counts smoothed by those of its domain, which are smoothed by
those of the whole corpus.  Texts in a language that the model does not know,
or in none, fit a model of arbitrary bytes better than any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooccur.operators.lineage import materialize

from .frames import join_on, uniform

#: Trigrams are hashed into this many features.
FEATURES = 1 << 13
#: A text counts as at most this many independent trigrams.
INDEPENDENT = 60.0
#: Observations that a parent's distribution weighs as much as.
STRENGTH = 5.0
#: Stands for every language that is not in the model, and for none.
UNKNOWN = "und"
#: Share of a text in a known language that may be anything, such as numbers.
NOISE = 0.1


def trigram_counts(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(FEATURES)
    mixed = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA6B) ^ data[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    return np.bincount(mixed >> np.uint32(19), minlength=FEATURES).astype(float)


def fit(labelled: DataFrame, sample: int = 20_000, seed: int = 3) -> dict[str, np.ndarray]:
    """Log probabilities of the features per language, from about ``sample``
    rows of ``text, language`` drawn from all rows with both.  What reaches
    the driver is one count per language and feature."""
    rows = labelled.where("text is not null and language is not null")
    total = rows.count()
    drawn = rows.where(uniform(F.col("text"), F.lit(seed)) < min(1.0, sample / max(total, 1)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, part in batch.groupby("language"):
                counts = sum(map(trigram_counts, part.text))
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"language": language, "feature": used, "n": counts[used]})

    sums = drawn.select("text", "language").mapInPandas(count, "language string, feature int, n double")
    table: dict[str, np.ndarray] = {}
    for row in sums.groupBy("language", "feature").agg(F.sum("n").alias("n")).collect():
        table.setdefault(row.language, np.full(FEATURES, 0.5))[row.feature] += row.n
    return {k: np.log(v / v.sum()) for k, v in sorted(table.items())}


def _likelihoods(batches: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text in batch.text:
            counts = trigram_counts(text)
            n = counts.sum()
            out.append(counts @ weights * min(1.0, INDEPENDENT / max(n, 1.0)))
        yield batch.drop(columns="text").assign(likelihood=out)


def _counted(rows: DataFrame, key: list[str], n: int, name: str) -> DataFrame:
    """Per key, how many texts each language fits best."""
    counts = F.array(*(F.sum((F.col("best") == i).cast("double")) for i in range(n)))
    return materialize(rows.groupBy(*key).agg(counts.alias(name)))


def _without_self(counts: str) -> Column:
    """Counts without the row's own vote."""
    return F.transform(counts, lambda c, i: c - (i == F.col("best")).cast("double"))


def _smoothed(counts: Column, parent: str) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c)
    return F.zip_with(counts, parent, lambda c, p: (c + STRENGTH * p) / (total + STRENGTH))


def identify(rows: DataFrame, model: dict[str, np.ndarray], threshold: float = 0.5) -> DataFrame:
    """One row per row of ``rows`` (``id, text, declared, suffix, domain,
    host``): ``id, language, posterior, text_language, accepted``.

    A row is accepted when the posterior of its best language reaches
    ``threshold`` and that language is not ``UNKNOWN``.  Missing evidence is a value of its own that says little;
    a text of less than three bytes is judged by the rest.  Without a single
    language in the model, languages are null and everything is accepted."""
    names = list(model)
    if not names:
        none = F.lit(None)
        return rows.select("id", none.cast("string").alias("language"), none.cast("double").alias("posterior"),
                           none.cast("string").alias("text_language"), F.lit(True).alias("accepted"))
    anything = np.full(FEATURES, -np.log(FEATURES))
    known = [np.logaddexp(np.log(1 - NOISE) + model[k], np.log(NOISE) + anything) for k in names]
    weights = np.array([*known, anything]).T
    names.append(UNKNOWN)
    keys = ["declared", "suffix", "domain", "host"]
    texts = rows.select("id", *(F.col(k).cast("string").alias(k) for k in keys), F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    scored = materialize(
        texts.mapInPandas(
            lambda it: _likelihoods(it, weights),
            f"id {id_type}, declared string, suffix string, domain string, host string, likelihood array<double>",
        ).withColumn("best", (F.array_position("likelihood", F.array_max("likelihood")) - 1).cast("int"))
    )
    n = len(names)
    totals = _counted(scored, [], n, "all").first()["all"] or [0.0] * n
    share = F.array(*(F.lit((c + 1) / (sum(totals) + n)) for c in totals))
    judged = scored.withColumn("_all", share)
    for key in ("domain", "host"):
        judged = join_on(judged, _counted(scored, [key], n, f"_{key}"), [key])
    judged = judged.withColumn("_domain", _smoothed(_without_self("_domain"), "_all")).withColumn(
        "_prior", _smoothed(_without_self("_host"), "_domain")
    )
    sums = F.array(*(F.lit(float(c) + 1.0) for c in totals))
    for key in ("declared", "suffix"):
        judged = join_on(judged, _counted(scored, [key], n, f"_{key}"), [key]).withColumn(
            f"_{key}", F.zip_with(_without_self(f"_{key}"), sums, lambda c, t: (c + 0.5) / t)
        )
    evidence = F.transform("likelihood", lambda x, i: x + F.ln(F.get("_prior", i)) + F.ln(F.get("_declared", i)) + F.ln(F.get("_suffix", i)))
    final = judged.withColumn("_e", evidence).withColumn("_top", F.array_max("_e"))
    posterior = 1 / F.aggregate("_e", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_top")))
    labels = F.array(*map(F.lit, names))
    language = F.get(labels, (F.array_position("_e", F.col("_top")) - 1).cast("int"))
    return final.select(
        "id", language.alias("language"), posterior.alias("posterior"), F.get(labels, F.col("best")).alias("text_language"),
        ((posterior >= threshold) & (language != UNKNOWN)).alias("accepted"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """``id, text, declared, suffix, domain, host`` of ``page_id, url, html``
    rows: visible text, declared language, the address's last host label and
    language folder, and the last two host labels."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*+>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/:?#]++)", 1))
    folder = F.regexp_extract("url", r"://[^/]++/([a-z]{2})(?:[/?#]|$)", 1)
    return pages.select(
        F.col("page_id").alias("id"), visible.alias("text"),
        F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1)).alias("declared"),
        F.concat_ws("/", F.substring_index(host, ".", -1), folder).alias("suffix"),
        F.substring_index(host, ".", -2).alias("domain"), host.alias("host"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """The same for ``doc_id, text, lang, source`` rows, which have no
    address: the source is the host."""
    none = F.lit(None).cast("string")
    return docs.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), none.alias("suffix"), none.alias("domain"), F.col("source").alias("host")
    )


def identified_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language cannot be told.  The model is
    fitted on a sample of the rows with a declared language."""
    model = fit(docs.select("text", F.col("lang").alias("language")))
    rejected = identify(document_evidence(docs), model).where("not accepted").select(F.col("id").alias("_rejected"))
    return docs.join(materialize(rejected), F.col("doc_id") == F.col("_rejected"), "left_anti")
