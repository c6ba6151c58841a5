"""Approximate corpus statistics with mergeable, bounded-memory sketches.

Each aggregate keeps a fixed-size sketch per partition that is merged
across partitions, so memory does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: HLL sketch size (2^k registers); lg_k = 14 gives about 0.8 % relative error.
HLL_LG_K = 14


def approx_vocabulary_size(term_docs: DataFrame, min_df: int = 4, slice_terms: int = 1 << 16) -> DataFrame:
    """One row: estimated distinct terms and estimated terms with df >= min_df.

    A sketch over all tokens gives the number of terms.  The share of terms
    with enough documents comes from a slice of the terms, chosen by hash and
    about ``slice_terms`` in number whatever the size of the corpus; its
    standard error is below 1 %.  Only that slice is grouped by term, and the
    documents of each are counted by a sketch, which is exact for the small
    counts that decide.
    """
    pairs = term_docs.select("doc_id", F.explode("terms").alias("term"))
    n = pairs.agg(F.hll_sketch_estimate(F.hll_sketch_agg("term", HLL_LG_K)).alias("n")).first()["n"] or 0
    in_slice = F.pmod(F.xxhash64("term"), F.lit(max(1, n // slice_terms))) == 0
    per_term = pairs.where(in_slice).groupBy("term").agg(F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", 12)).alias("df"))
    share = per_term.agg(F.avg((F.col("df") >= min_df).cast("int")).alias("share")).first()["share"] or 0.0
    return term_docs.sparkSession.createDataFrame(
        [(float(n), n * share)], "n_terms_estimate double, n_kept_estimate double")


def approx_top_terms(term_docs: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """About ``k`` terms with the highest row frequency, from a frequent-items sketch."""
    per_row = term_docs.select(F.explode(F.array_distinct("terms")).alias("term"))
    top = per_row.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("term"), F.col("e.count").cast("double").alias("df_estimate"))


def length_quantiles(term_docs: DataFrame, qs: Sequence[float] = (0.1, 0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """``q, length``: approximate quantiles of terms per row (rank error 1/accuracy)."""
    lengths = term_docs.select(F.size("terms").cast("bigint").alias("n"))
    agg = lengths.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(F.arrays_zip(qarr.alias("q"), F.col("v").alias("length")).alias("z")).select(
        F.explode("z").alias("e")).select(F.col("e.q").alias("q"), F.col("e.length").cast("bigint").alias("length"))
