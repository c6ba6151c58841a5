"""Licences that a text names, by ordered signature rules.

Each rule has a keyword.  Only texts that contain it as a word are matched
with the rule's regular expression, so ordinary prose costs one set lookup per
word.  Where matches overlap, one that lies within a match of higher priority
is dropped; within one priority the longer match wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclab.llm.license_rules import SECTIONS, TAG
from topiclab.plans.tables import read_table

#: Phrases whose places are always reported, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_TABLE = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_RESULT = pa.struct([
    ("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))),
    ("found", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())])))])


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    score: float


def _whole_words(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


@cache
def rules() -> tuple[Rule, ...]:
    """All rules in order of priority."""
    out = [Rule("", b"spdx", _whole_words(TAG + r" ((?:[a-z]+|[0-9])(?: (?:[0-9]+|clause|only|or later|by|sa|nc|nd)){0,5})"), 0, 1.0)]
    for priority, (section, score) in enumerate(SECTIONS):
        for line in section.strip().splitlines():
            label, keyword, pattern = line.split(" | ", 2)
            out.append(Rule(label, keyword.encode(), _whole_words(pattern), priority, score))
    return tuple(out)


@cache
def _by_keyword() -> dict[bytes, list[Rule]]:
    table: dict[bytes, list[Rule]] = {}
    for rule in rules():
        table.setdefault(rule.keyword, []).append(rule)
    return table


_PHRASES = tuple((label, phrase.split()[0].encode(), _whole_words(phrase)) for phrase, label in PHRASES.items())


class Spans:
    """Kept spans that no other kept span contains, by start and so also by end."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def covers(self, start: int, end: int) -> bool:
        at = bisect_right(self.starts, start)
        return at > 0 and self.ends[at - 1] >= end

    def add(self, start: int, end: int) -> None:
        """Add a span that is not covered, in place of those that it covers."""
        at, to = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[at:max(at, to)], self.ends[at:max(at, to)] = [start], [end]


def scan(text: str) -> dict:
    """Number of words, places of the fixed phrases, and detections left after suppression.

    Words are runs of letters and digits, A-Z in lower case; any character
    outside ASCII counts as a letter.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_TABLE).split()
    by_keyword = _by_keyword()
    keywords = by_keyword.keys() & words
    phrases, found = [], []
    if keywords:
        line = b" ".join(words)
        ends = list(accumulate(len(word) + 1 for word in words))

        def number(place: int) -> int:
            return bisect_right(ends, place)
        for label, keyword, pattern in _PHRASES:
            if keyword in keywords:
                phrases += [{"label": label, "first_word": number(m.start())} for m in pattern.finditer(line)]
        matches = []
        for keyword in keywords:
            for rule in by_keyword[keyword]:
                for m in rule.pattern.finditer(line):
                    label = rule.label or m[1].decode().replace(" ", "-")
                    matches.append((rule.priority, m.start() - m.end(), m.start(), m.end(), label, rule.score))
        kept = Spans()
        for _, _, start, end, label, score in sorted(matches):
            if not kept.covers(start, end):
                kept.add(start, end)
                found.append({"label": label, "first_word": number(start), "n_words": number(end - 1) - number(start) + 1, "score": score})
    return {"n_words": len(words), "phrases": phrases, "found": found}


def _scan(texts: pa.Array) -> pa.Array:
    return pa.array([scan(text.as_py() or "") for text in texts], _RESULT)


def licenses(text: Column) -> Column:
    """The licences a text names: struct of ``n_words``, ``phrases`` and ``found``.

    ``phrases`` lists every place of the fixed phrases, ``found`` the matches
    of the rules with the words they cover and a confidence.  A null text is
    read as an empty one.
    """
    kind = "n_words long, phrases array<struct<label:string,first_word:long>>, found array<struct<label:string,first_word:long,n_words:long,score:double>>"
    return F.arrow_udf(_scan, kind)(text.cast("string"))


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", licenses(F.col("text")).alias("licence"))
    places, base = F.col("licence.phrases.first_word"), F.col("licence.phrases.label")
    every = F.concat(base, F.col("licence.found.label"))
    return docs.select(
        "doc_id", F.col("licence.n_words").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.coalesce(F.array_max("licence.found.score"), F.lit(0.0)).alias("score"), F.col("licence.found").alias("found"))
