"""Secret spans and redaction against plain Python.  All credentials here are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from topiclab.llm import secret_scan

PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def made_up_text(rng, parts):
    pieces = ["é🙂", "token=", "a.b", "password: ", "AKIA" + "A1B2" * 5, "Zx9" * 9, "shortZx9", " ", "\n", ".", "="]
    return "".join(rng.choice([*pieces, f"{rng.getrandbits(130):x}"]) for _ in range(parts))


def base_by_hand(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def redacted_by_hand(text, spans):
    out, at = "", 0
    for start, end, _ in spans:
        if start >= at:
            out += text[at:start] + "[SECRET]"
        at = max(at, end)
    return out + text[at:]


def test_spans_and_redaction_equal_plain_python(spark):
    """Texts with up to some thousand matches, so that running values cross their blocks and texts their pages."""
    rng = random.Random(3)
    texts = [None, "", "nothing here", *(made_up_text(rng, n) for n in (1, 3, 10, 100, 1000, 9000) for _ in range(5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every_string = F.array_repeat(F.lit(2.0), 128 * 128)  # a model that takes each long string for a random one
    found = secret_scan.with_secrets(docs, every_string).withColumn("clean", secret_scan.redacted(F.col("text"), F.col("secret_spans"))).collect()
    assert len(found) == len(texts)
    for row in found:
        text = row.text or ""
        base = base_by_hand(text)
        strings = [(m.start(), m.end(), "random") for m in re.finditer(r"[A-Za-z0-9+/_=-]{20,}", text) if re.search("[A-Za-z]", m[0])]
        free = [s for s in strings if not any(b[0] < s[1] and s[0] < b[1] for b in base)]
        assert [(s.start, s.end, s.kind) for s in row.base_spans] == base
        spans = [(s.start, s.end, s.kind) for s in row.secret_spans]
        assert sorted(spans) == sorted(base + free)
        assert row.clean == (None if row.text is None else redacted_by_hand(text, spans))
