"""Text analysis as Column expressions.

The analyser follows an English analyser chain:

1. split into word tokens (an approximation of Unicode word boundaries),
   dropping underscore-only tokens and tokens over 255 characters;
2. strip a final possessive ``'s`` / ``’s``;
3. lowercase (accents are kept);
4. drop the 33 English stop words below;
5. Porter-stem;
6. drop terms containing an ASCII digit or a period.

Steps 1-4 and 6 are JVM expressions (regex, ``transform``, ``filter``) that
stay inside whole-stage code generation.  Step 5 is the only Python step: an
Arrow UDF that stems each distinct token of a batch once.
"""

from __future__ import annotations

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from topiclab.functions import porter
from topiclab.functions.porter import stem_cached

# Python workers may not have this package installed: ship the stemmer and
# the UDF body inside the pickled function instead of by import.
cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Word token: runs of letters/marks joined by a single ' ’ . or :, runs of
#: digits joined by . , ; ' ’, or underscores, concatenated.  The quantifiers
#: are possessive, so that the matcher needs no stack for very long tokens.
TOKEN_PATTERN = r"(?:[\p{L}\p{M}]++(?:['’.:][\p{L}\p{M}]++)*+|\p{Nd}++(?:[.,;'’]\p{Nd}++)*+|_++)++"

#: The 33 English stop words removed after lowercasing.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

MAX_TOKEN_LENGTH = 255

#: White space for word counts: space, tab, newline, vertical tab, form feed,
#: carriage return (a no-break space is not white space).
_WS = r"[ \t\n\x0B\f\r]"


def _str(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def raw_tokens(body: Column | str) -> Column:
    """Word tokens of ``body`` in text order, before any normalisation."""
    toks = F.regexp_extract_all(F.coalesce(_str(body), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.filter(
        toks, lambda t: (F.length(t) <= MAX_TOKEN_LENGTH) & ~t.rlike("^_+$")
    )


def normalized_tokens(body: Column | str) -> Column:
    """Tokens after possessive stripping, lowercasing and stop-word removal."""
    toks = F.transform(
        raw_tokens(body), lambda t: F.lower(F.regexp_replace(t, "['’][sS]$", ""))
    )
    return F.filter(toks, lambda t: ~t.isin(STOP_WORDS))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _stem_lists(tokens: pa.Array) -> pa.Array:
    # Stem the distinct values of the batch once, then gather them back into
    # the original list layout (offsets and nulls are reused as they are).
    values = tokens.values
    if len(values) == 0:
        return tokens
    encoded = pc.dictionary_encode(values)
    distinct = encoded.dictionary.to_pylist()
    stems = pa.array([stem_cached(v) for v in distinct], type=pa.string())
    stemmed = stems.take(encoded.indices)
    return pa.ListArray.from_arrays(tokens.offsets, stemmed, mask=tokens.is_null())


def stem_tokens(tokens: Column | str) -> Column:
    """Porter stems of an ``array<string>`` of lowercased tokens."""
    return _stem_lists(_str(tokens))


def drop_numeric_terms(terms: Column | str) -> Column:
    """Remove terms that contain an ASCII digit or a period."""
    return F.filter(_str(terms), lambda t: ~t.rlike("[0-9.]"))


def analyze(body: Column | str, stem: bool = True, drop_numeric: bool = True) -> Column:
    """The full analyser: ``body`` string to its ``array<string>`` of terms."""
    terms = normalized_tokens(body)
    if stem:
        terms = stem_tokens(terms)
    if drop_numeric:
        terms = drop_numeric_terms(terms)
    return terms


def word_count(body: Column | str) -> Column:
    """Whitespace word count with a JVM ``String.split`` convention.

    Empty text counts 1, text of only white space counts 0; otherwise
    trailing white space is removed and the pieces between runs of white
    space are counted, a leading empty piece included.
    """
    b = F.coalesce(_str(body), F.lit(""))
    trimmed = F.regexp_replace(b, _WS + r"+\z", "")
    return (
        F.when(b == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(F.size(F.split(trimmed, _WS + "+")))
        .cast("bigint")
    )
