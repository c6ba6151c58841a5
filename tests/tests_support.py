"""Plain-Python versions of the analyser rules, for cross-checks."""

import math
from collections import defaultdict

import regex

from topiclab.functions.porter import stem
from topiclab.functions.text import STOP_WORDS, TOKEN_PATTERN

_TOKEN = regex.compile(TOKEN_PATTERN)
_STOP = set(STOP_WORDS)
_WS = "[ \t\n\x0b\f\r]"


def analyse_python(text):
    out = []
    for m in _TOKEN.finditer(text or ""):
        t = m.group(0)
        if len(t) > 255 or set(t) == {"_"}:
            continue
        t = regex.sub(r"['’][sS]$", "", t).lower()
        if t in _STOP:
            continue
        t = stem(t)
        if regex.search(r"[0-9.]", t):
            continue
        out.append(t)
    return out


def word_count_python(text):
    text = text or ""
    if text == "":
        return 1
    trimmed = regex.sub(_WS + "+$", "", text)
    if trimmed == "":
        return 0
    return len(regex.split(_WS + "+", trimmed))


def ranked_by_hand(model, weights, keys, k):
    """The k best (label, score) per text with kept terms, every class scored in plain Python."""
    terms = defaultdict(dict)
    for r in model.class_terms.collect():
        terms[r.label][r.term] = r.s
    classes = model.class_table().collect()
    texts = defaultdict(list)
    for r in weights.collect():
        texts[tuple(r[key] for key in keys)].append((r.term, r.x))
    out = {}
    for key, pairs in texts.items():
        scores = [(c.label, c.log_prior + math.fsum(x * (math.log(terms[c.label].get(t, 0.0) + model.smoothing) - c.log_norm) for t, x in pairs))
                  for c in classes]
        out[key] = sorted(scores, key=lambda s: (-round(s[1], 9), s[0]))[:k]
    return out
