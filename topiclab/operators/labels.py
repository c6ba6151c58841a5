"""Label operators: topic allow-list, unlabeled rows, the training label."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Newswire topic codes kept by default, compared exactly (case and spaces
#: count, so hyphenated codes such as money-fx are not kept).
DEFAULT_TOPICS = (
    "bop coffee corn cpi crude dlr fx gas gnp gold grain interest livestock "
    "money nat oil oilseed ship soybean sugar supply trade veg wheat"
).split()


def allowed_labels(labels: Column | str, topics: Iterable[str] = DEFAULT_TOPICS) -> Column:
    """Labels on the allow-list, each kept once at its first position."""
    col = F.col(labels) if isinstance(labels, str) else labels
    allowed = list(topics)
    return F.array_distinct(F.filter(F.coalesce(col, F.array().cast("array<string>")),
                                     lambda x: x.isin(allowed)))


def keep_topics(docs: DataFrame, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Replace ``labels`` by its allowed codes, repeats removed, order kept."""
    return docs.withColumn("labels", allowed_labels("labels", topics))


def drop_unlabeled(docs: DataFrame) -> DataFrame:
    """Drop documents whose label list is empty."""
    return docs.where(F.size("labels") > 0)


def first_label(labels: Column | str = "labels") -> Column:
    """The training label: first element in source order, NULL when empty."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.get(col, 0)


def with_first_label(docs: DataFrame) -> DataFrame:
    return docs.withColumn("label", first_label("labels"))


def topic_code_counts(articles: DataFrame, topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Per raw topic code: rows holding it, rows where it is first, allowed.

    Each row contributes each of its distinct codes once, so the aggregate
    is a plain count with map-side combining; a hot code costs no more than
    a rare one.
    """
    allowed = list(topics)
    codes = F.coalesce(F.col("topics"), F.array().cast("array<string>"))
    per_row = articles.select(
        F.explode(F.array_distinct(codes)).alias("topic"),
        F.get(codes, 0).alias("first"),
    )
    return per_row.groupBy("topic").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("first") == F.col("topic"), 1)).alias("n_first"),
    ).withColumn("allowed", F.col("topic").isin(allowed))
