"""Porter's suffix-stripping stemmer (M. F. Porter, *Program* 14(3), 1980).

This is the original algorithm with the author's later refinements, which
most analysers ship: step 2 maps ``bli`` to ``ble`` (in place of ``abli``)
and ``logi`` to ``log``, and words of one or two letters are left alone.
It works on lowercased tokens; any character other than a, e, i, o, u (and
``y`` after a vowel or at the start) counts as a consonant, so accented
letters, digits and punctuation are consonants.

The functions are pure Python so they can run inside Arrow UDF workers;
:func:`stem_cached` memoizes per worker process, since token frequencies
follow Zipf's law and most lookups repeat.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


def _is_consonant(w: str, i: int) -> bool:
    c = w[i]
    if c in _VOWELS:
        return False
    if c == "y":
        return i == 0 or not _is_consonant(w, i - 1)
    return True


def _measure(w: str, end: int) -> int:
    """Number of vowel-consonant sequences in ``w[:end]`` ([C](VC)^m[V])."""
    n = 0
    i = 0
    while i < end and _is_consonant(w, i):
        i += 1
    while i < end:
        while i < end and not _is_consonant(w, i):
            i += 1
        if i >= end:
            break
        n += 1
        while i < end and _is_consonant(w, i):
            i += 1
    return n


def _has_vowel(w: str, end: int) -> bool:
    return any(not _is_consonant(w, i) for i in range(end))


def _ends_double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_consonant(w, len(w) - 1)


def _ends_cvc(w: str, end: int) -> bool:
    """``w[:end]`` ends consonant-vowel-consonant, the last not w, x or y."""
    if end < 3:
        return False
    i = end - 1
    if not _is_consonant(w, i) or _is_consonant(w, i - 1) or not _is_consonant(w, i - 2):
        return False
    return w[i] not in "wxy"


def _step1ab(w: str) -> str:
    if w.endswith("s"):
        if w.endswith("sses") or w.endswith("ies"):
            w = w[:-2]
        elif w[-2] != "s":
            w = w[:-1]
    if w.endswith("eed"):
        if _measure(w, len(w) - 3) > 0:
            w = w[:-1]
        return w
    if w.endswith("ed"):
        stem_end = len(w) - 2
    elif w.endswith("ing"):
        stem_end = len(w) - 3
    else:
        return w
    if not _has_vowel(w, stem_end):
        return w
    w = w[:stem_end]
    if w.endswith(("at", "bl", "iz")):
        return w + "e"
    if _ends_double_consonant(w):
        return w if w[-1] in "lsz" else w[:-1]
    if _measure(w, len(w)) == 1 and _ends_cvc(w, len(w)):
        return w + "e"
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w, len(w) - 1):
        return w[:-1] + "i"
    return w


# Suffix rules of steps 2 and 3, grouped by the letter the table is keyed on
# (step 2: the second-to-last letter, step 3: the last letter).  Within a
# group the first suffix that matches decides; it is replaced only when the
# remaining stem has measure > 0.
_STEP2 = {
    "a": (("ational", "ate"), ("tional", "tion")),
    "c": (("enci", "ence"), ("anci", "ance")),
    "e": (("izer", "ize"),),
    "l": (("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous")),
    "o": (("ization", "ize"), ("ation", "ate"), ("ator", "ate")),
    "s": (("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous")),
    "t": (("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")),
    "g": (("logi", "log"),),
}

_STEP3 = {
    "e": (("icate", "ic"), ("ative", ""), ("alize", "al")),
    "i": (("iciti", "ic"),),
    "l": (("ical", "ic"), ("ful", "")),
    "s": (("ness", ""),),
}

# Step 4 suffixes, keyed on the second-to-last letter; removed when the stem
# has measure > 1.  "ion" is handled separately (stem must end in s or t).
_STEP4 = {
    "a": ("al",),
    "c": ("ance", "ence"),
    "e": ("er",),
    "i": ("ic",),
    "l": ("able", "ible"),
    "n": ("ant", "ement", "ment", "ent"),
    "s": ("ism",),
    "t": ("ate", "iti"),
    "u": ("ous",),
    "v": ("ive",),
    "z": ("ize",),
}


def _replace_first(w: str, rules) -> str:
    for suffix, repl in rules:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            return stem + repl if _measure(stem, len(stem)) > 0 else w
    return w


def _step2(w: str) -> str:
    if len(w) < 2:
        return w
    return _replace_first(w, _STEP2.get(w[-2], ()))


def _step3(w: str) -> str:
    return _replace_first(w, _STEP3.get(w[-1], ()))


def _step4(w: str) -> str:
    if len(w) < 2:
        return w
    key = w[-2]
    stem = None
    if key == "o":
        if w.endswith("ion") and len(w) > 3 and w[-4] in "st":
            stem = w[:-3]
        elif w.endswith("ou"):
            stem = w[:-2]
    else:
        for suffix in _STEP4.get(key, ()):
            if w.endswith(suffix):
                stem = w[: len(w) - len(suffix)]
                break
    if stem is not None and _measure(stem, len(stem)) > 1:
        return stem
    return w


def _step5(w: str) -> str:
    if w.endswith("e"):
        m = _measure(w, len(w) - 1)
        if m > 1 or (m == 1 and not _ends_cvc(w, len(w) - 1)):
            w = w[:-1]
    if w.endswith("ll") and _measure(w, len(w)) > 1:
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """Porter stem of one lowercased token."""
    if len(word) <= 2:
        return word
    w = _step1ab(word)
    w = _step1c(w)
    w = _step2(w)
    w = _step3(w)
    w = _step4(w)
    return _step5(w)


_CACHE: dict[str, str] = {}
_CACHE_LIMIT = 1_000_000


def stem_cached(word: str) -> str:
    """:func:`stem` with a per-process memo of bounded size."""
    hit = _CACHE.get(word)
    if hit is None:
        if len(_CACHE) >= _CACHE_LIMIT:
            _CACHE.clear()
        hit = _CACHE[word] = stem(word)
    return hit
