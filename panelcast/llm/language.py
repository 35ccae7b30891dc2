"""Language of web pages by Bayesian fusion of several kinds of evidence.

Each kind gives a log-likelihood per language, and their sum is the evidence:

* the visible text, by the frequencies of hashed character trigrams,
* the language that the markup declares, which is right most of the time,
* the address: a country suffix or a language code as the first path segment.

What else a host publishes decides the prior. Expected language counts are
added up per host, per domain and over all pages, and each level is smoothed
towards the one above it, so a host with few pages follows its domain.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import checkpoint_dir
from panelcast.sources.tables import read_parquet, table_path

BUCKETS = 1 << 16
MARKUP = regex.compile(r"(?is)<(script|style|nav|footer|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
#: Chance that declared markup and an address tell the truth.
MARKUP_TRUST, ADDRESS_TRUST = 0.9, 0.8
#: Trigrams of one text are far from independent; this many at most count in full.
FULL_EVIDENCE = 50
#: Pages that the level above counts for when a prior is smoothed.
SMOOTHING = 5.0


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of a text in lower case, its white space joined."""
    data = np.frombuffer(" ".join(["", *text.lower().split(), ""]).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    return ((data[:-2] * 65_599 + data[1:-1]) * 65_599 + data[2:]) * np.uint32(2_654_435_761) >> np.uint32(16)


@dataclass
class TextModel:
    """Log-frequency of each trigram bucket in each language."""

    languages: list[str]
    table: np.ndarray

    def evidence(self, text: str) -> np.ndarray:
        found = trigrams(text)
        if not len(found):
            return np.zeros(len(self.languages))
        return self.table[:, found].mean(axis=1) * min(len(found), FULL_EVIDENCE)


def train(texts: list[str], languages: list[str]) -> TextModel:
    names = sorted(set(languages))
    counts = np.full((len(names), BUCKETS), 0.5)
    for text, language in zip(texts, languages):
        counts[names.index(language)] += np.bincount(trigrams(text), minlength=BUCKETS)
    return TextModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def fit(docs: DataFrame, sample: int = 4_000) -> TextModel:
    """Train on up to ``sample`` documents with a known ``lang``, chosen by a
    hash of their id. Rows without id, text or language are left out."""
    chosen = docs.filter("lang is not null").select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    found = docs.select("doc_id", "text", "lang").dropna().join(F.broadcast(chosen.distinct()), "doc_id").select("text", "lang").toArrow()
    return train(found["text"].to_pylist(), found["lang"].to_pylist())


def page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """``id, host, domain, declared, evidence`` per row of ``id, url, html``.
    Null and empty fields give no evidence."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]):
        model = shared.value
        for batch in batches:
            rows = [model.evidence(html.unescape(MARKUP.sub(" ", h or ""))) for h in batch["html"].to_pylist()]
            for row, declared, address in zip(rows, batch["declared"].to_pylist(), batch["address"].to_pylist()):
                for claim, trust in ((declared, MARKUP_TRUST), (address, ADDRESS_TRUST)):
                    if claim in model.languages and len(rows[0]) > 1:
                        row += np.log([trust if l == claim else (1 - trust) / (len(row) - 1) for l in model.languages])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["host"], batch["domain"], batch["declared"], pa.array(rows, pa.list_(pa.float64()))],
                ["id", "host", "domain", "declared", "evidence"])

    code = lambda c: F.nullif(F.lower(c), F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]*)", 1))
    segment = code(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://[^/?#]*/([a-zA-Z]{2})(?:[/?#-]|$)", 1))
    source = pages.withColumns({
        "host": host, "domain": F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1),
        "declared": code(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)),
        "address": F.coalesce(segment, code(F.regexp_extract(host, r"\.([a-z]{2})$", 1)))})
    return source.select("id", "host", "domain", "declared", "address", "html").mapInArrow(
        run, "id long, host string, domain string, declared string, evidence array<double>")


def identify(pages: DataFrame, model: TextModel, id_col: str = "page_id", url_col: str = "url",
             html_col: str = "html") -> DataFrame:
    """``id, lang, probability, declared`` for every row of ``pages``.

    A page without any evidence gets the language that its host, its domain or
    all pages have most. Ties go to the first language in order of name. A model
    that knows no language leaves ``lang`` and ``probability`` null."""
    n, names = len(model.languages), F.array(*map(F.lit, model.languages))
    checkpoint_dir(pages.sparkSession)
    evidence = page_evidence(pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                                          F.col(html_col).cast("string").alias("html")), model).checkpoint()
    if not n:
        return evidence.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("lang"),
                               F.lit(None).cast("double").alias("probability"), "declared")
    total = F.aggregate("evidence", F.lit(None).cast("double"), lambda a, x: F.greatest(a, x))
    weights = F.transform("evidence", lambda x: F.exp(x - total))
    share = lambda i: F.get("weights", F.lit(i)) / F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)
    sums = [F.sum(share(i)).alias(f"n{i}") for i in range(n)]
    hosts = evidence.withColumn("weights", weights).groupBy("domain", "host").agg(*sums)
    domains = hosts.groupBy("domain").agg(*(F.sum(f"n{i}").alias(f"d{i}") for i in range(n)))
    everything = domains.agg(*(F.sum(f"d{i}") for i in range(n))).first()
    overall = [((c or 0) + 1) / (sum(c or 0 for c in everything) + n) for c in everything]

    def smoothed(prefix: str, above) -> list:
        size = sum((F.col(f"{prefix}{i}") for i in range(n)), F.lit(0.0))
        return [(F.col(f"{prefix}{i}") + SMOOTHING * above[i]) / (size + SMOOTHING) for i in range(n)]

    domain_prior = smoothed("d", [F.lit(p) for p in overall])
    priors = hosts.join(domains, "domain").select("host", F.array(*smoothed("n", domain_prior)).alias("prior"))
    score = F.zip_with("evidence", "prior", lambda e, p: e + F.log(p))
    best = F.array_max("score")
    return (evidence.join(priors, "host").withColumn("score", score)
            .select(F.col("id").alias(id_col), F.get(names, F.array_position("score", best).cast("int") - 1).alias("lang"),
                    (1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"), "declared"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of the pages table, by a text model trained on
    the documents table."""
    pages, docs = (read_parquet(spark, table_path(data_dir, t)) for t in ("pages", "documents"))
    return identify(pages, fit(docs))
