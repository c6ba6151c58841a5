"""Secrets in text: fixed patterns, and strings that look random.

Assignments of credentials, access keys and long hexadecimal strings are found
by pattern.  Any other long string is read by two character Markov models, one
of random strings and one of ordinary words; it counts as a secret if the
first explains it much better.  All of it is column expressions, so a scan
runs inside Spark's own engine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclab.plans.tables import read_table

#: Kinds of fixed patterns in the order in which spans at one place are listed,
#: the group that holds the secret itself, and its least length.
BASE_KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
)
#: Strings long enough to be judged by the models.  Plain numbers and ruled lines have no letter.
_STRING = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
_WORD = r"(?<![A-Za-z0-9])[A-Za-z]{8,}+"
_LETTERS = 128
#: Items of a block of running values, and characters of a page of text.
_BLOCK = 256
_PAGE = 1024
_SPAN = "struct<start:int,end:int,rank:int,kind:string>"


def labelled_strings(texts: DataFrame, text_col: str = "text", samples: int = 20_000) -> DataFrame:
    """Strings to train on: (sample, random).

    Ordinary ones are ``samples`` different words of eight letters or more,
    picked from the whole corpus by hash, as they are and in upper case.  Each
    also gives a random one, a SHA-256 digest in hexadecimal or base64.
    """
    words = (texts.select(F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(_WORD), F.lit(0))).alias("sample"))
             .distinct().orderBy(F.xxhash64("sample"), "sample").limit(samples))
    digest = F.sha2("sample", 256)
    random = F.when(F.pmod(F.xxhash64("sample"), F.lit(3)) == 0, digest).otherwise(F.translate(F.base64(F.unhex(digest)), "=\r\n", ""))
    return words.select(F.explode(F.array(F.struct("sample", F.lit(False).alias("random")), F.struct(F.upper("sample").alias("sample"), F.lit(False).alias("random")), F.struct(random.alias("sample"), F.lit(True).alias("random")))).alias("s")).select("s.*")


def train(samples: DataFrame) -> Column:
    """Log-likelihood ratio of each pair of neighbouring ASCII characters, as a constant array.

    ``samples`` has a string ``sample`` and a boolean ``random``.  Null
    labels, null and one-letter samples teach nothing; without any sample all
    ratios are 0.
    """
    pairs = samples.where("random is not null and length(sample) > 1").select(
        "random", F.explode(F.expr("transform(sequence(1, length(sample) - 1), i -> substr(sample, i, 2))")).alias("pair"))
    counts = (pairs.select("random", F.ascii("pair").alias("a"), F.ascii(F.substr("pair", F.lit(2))).alias("b"))
              .where((F.col("a") < _LETTERS) & (F.col("b") < _LETTERS)).groupBy("a", "b")
              .agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o")).collect())  # at most 128 x 128 rows
    pair = {"r": {(row.a, row.b): row.r for row in counts}, "o": {(row.a, row.b): row.o for row in counts}}

    def log_chance(kind: str) -> dict[tuple[int, int], float]:
        """Chance of b after a; where a is rare, b's overall share decides."""
        before, after = Counter(), Counter()
        for (a, b), n in pair[kind].items():
            before[a] += n
            after[b] += n
        share = [(after[b] + 0.5) / (after.total() + 64) for b in range(_LETTERS)]
        return {(a, b): math.log((pair[kind].get((a, b), 0) + 8 * share[b]) / (before[a] + 8)) for a in range(_LETTERS) for b in range(_LETTERS)}
    random, ordinary = log_chance("r"), log_chance("o")
    table = ",".join(f"{random[a, b] - ordinary[a, b]:.4f}" for a in range(_LETTERS) for b in range(_LETTERS))
    return F.split(F.lit(table), ",").cast("array<double>")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``first``, then for each item what ``step`` makes of the value before it and the item.

    An append copies the array it extends, so values are gathered in blocks:
    time grows with the number of items, not with its square.
    """
    def block(items: Column, done: Column, at: Column) -> Column:
        last = F.element_at(F.element_at(done, -1), -1)
        values = F.aggregate(F.slice(items, at, _BLOCK), F.array(last), lambda values, item: F.array_append(values, step(F.element_at(values, -1), item)))
        return F.array_append(done, values)

    def blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK))
        return F.aggregate(starts, F.array(F.array(first)), lambda done, at: block(items, done, at))
    later = F.transform(_let(items, blocks), lambda values, i: F.when(i == 0, values).otherwise(F.slice(values, 2, _BLOCK)))
    return F.flatten(later)


def _found(text: Column, pattern: str, group: int, kind: str, rank: int, is_secret: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost matches that do not overlap, if their group is a secret."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    parts = F.zip_with(F.arrays_zip(hits.alias("hit"), values.alias("value")), F.split(text, pattern, -1), lambda match, gap: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(match["hit"]), F.lit(0)).alias("length"), F.coalesce(is_secret(match["value"]), F.lit(False)).alias("keep")))

    def spans(parts: Column) -> Column:
        ends = F.slice(running(parts, F.lit(0), lambda at, part: at + part["gap"] + part["length"]), 2, F.size(parts))
        found = F.zip_with(parts, ends, lambda part, end: F.when(part["keep"], F.struct(
            (end - part["length"]).alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))))
        return F.filter(found, lambda span: span.isNotNull())
    return F.when(text.rlike(pattern), _let(parts, spans)).otherwise(F.array()).cast(f"array<{_SPAN}>")


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and kind: array of (start, end, rank, kind)."""
    def long_enough(least: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= least
    return F.array_sort(F.concat(*(_found(text, pattern, group, kind, rank, long_enough(least)) for rank, (kind, pattern, group, least) in enumerate(BASE_KINDS))),
                        _by_place)


def _by_place(a: Column, b: Column) -> Column:
    key = [F.struct(x["start"], x["rank"], x["end"]) for x in (a, b)]
    return F.when(key[0] < key[1], -1).when(key[0] > key[1], 1).otherwise(0)


def random_spans(text: Column, model: Column, threshold: float) -> Column:
    """Spans of long strings whose mean log-likelihood ratio per character exceeds ``threshold``."""
    def ratio(value: Column) -> Column:
        codes = F.transform(F.split(value, ""), F.ascii)
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.element_at(model, (a * _LETTERS + b + 1).cast("int")))
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x) / F.size(codes)
    return _found(text, _STRING, 0, "random", len(BASE_KINDS), lambda value: F.when(F.length(value) >= 20, ratio(value) > threshold))


def _with_free(base: Column, others: Column) -> Column:
    """All spans of ``base``, and those of ``others`` that touch none of them, by place.

    A span is free if the spans of ``base`` before it end by its start and
    those after it start at its end or later.
    """
    def is_base(span: Column) -> Column:
        return span["rank"] < len(BASE_KINDS)

    def free(spans: Column) -> Column:
        ended = running(spans, F.lit(0), lambda end, span: F.when(is_base(span), F.greatest(end, span["end"])).otherwise(end))
        begun = F.reverse(running(F.reverse(spans), F.lit(2 ** 31 - 1), lambda start, span: F.when(is_base(span), span["start"]).otherwise(start)))
        placed = F.arrays_zip(spans.alias("span"), ended.alias("ended"), F.slice(begun, 2, F.size(begun)).alias("begun"))
        kept = F.filter(placed, lambda p: is_base(p["span"]) | ((p["ended"] <= p["span"]["start"]) & (p["begun"] >= p["span"]["end"])))
        return F.transform(kept, lambda p: p["span"])
    return F.when(F.size(others) > 0, _let(F.array_sort(F.concat(base, others), _by_place), free)).otherwise(base)


def with_secrets(docs: DataFrame, model: Column, text_col: str = "text", threshold: float = 1.0, base: str = "base_spans", spans: str = "secret_spans") -> DataFrame:
    """Add the spans of secrets in each text, as two arrays of (start, end, rank, kind).

    ``base`` holds those of the fixed patterns, ``spans`` also the random
    strings that touch none of them.  Positions count code points from 0, the
    end is exclusive.  Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.withColumn(base, base_spans(text))
    return docs.withColumn(spans, random_spans(text, model, threshold)).withColumn(spans, _with_free(F.col(base), F.col(spans)))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    def passage(pages: Column, start: Column, end: Column) -> Column:
        """Part of the text, read from the pages it lies on instead of from the text's start."""
        first, last = F.floor(start / _PAGE).cast("int"), F.floor(end / _PAGE).cast("int")
        return F.substring(F.array_join(F.slice(pages, first + 1, last - first + 1), ""), start - first * _PAGE + 1, end - start)

    def cleaned(pages: Column) -> Column:
        ended = running(spans, F.lit(0), lambda end, span: F.greatest(end, span["end"]))
        pieces = F.zip_with(ended, spans, lambda end, span: F.when(span.isNull(), passage(pages, end, F.length(text))).when(
            span["start"] >= end, F.concat(passage(pages, end, span["start"]), F.lit(mark))).otherwise(""))
        return F.array_join(pieces, "")
    return F.when(F.size(spans) > 0, _let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0)), cleaned)).otherwise(text)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_secrets(docs, train(labelled_strings(docs)))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("secret_spans").alias("spans"))
