"""Long texts, tables stored as folders, many equal classes, stores that outlive a session."""

import pytest
from pyspark.sql import functions as F

from topiclab import session
from topiclab.functions.text import analyze, word_count
from topiclab.operators.bayes import representative_classes


def test_long_token_is_dropped(spark):
    text = "grain " + "a1" * 50_000 + " wheat"
    row = spark.createDataFrame([(text,)], "text string").select(analyze("text").alias("terms")).first()
    assert row.terms == ["grain", "wheat"]


def test_white_space_before_a_final_line_separator(spark):
    row = spark.createDataFrame([("one \u0085",)], "text string").select(word_count("text").alias("n")).first()
    assert row.n == 2


def test_many_classes_without_terms_have_one_representative(spark):
    empty = spark.range(12_000).select(F.format_string("page%05d", "id").alias("label"), F.lit(1).alias("n_docs"), F.lit(-9.0).alias("log_prior"), F.lit(3.0).alias("log_norm"))
    assert [r.label for r in representative_classes(empty).collect()] == ["page00000"]


def test_stored_tables_have_the_same_path_in_every_application(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert session.stable_path(spark, "corpus", "x").startswith(f"{root}/topiclab/corpus-")


@pytest.mark.parametrize("text, n", [("", 1), (" ", 0), ("a b", 2)])
def test_word_count_edges(spark, text, n):
    assert spark.createDataFrame([(text,)], "text string").select(word_count("text").alias("n")).first().n == n
