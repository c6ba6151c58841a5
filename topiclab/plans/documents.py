"""Jobs over a generic text table: ``documents`` with optional ``labels``.

Any table with a key, a text column and a label column can be classified:
here the key is ``doc_id``, the text ``text`` and the label the language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclab.operators import bayes, evaluation
from topiclab.operators import features as feat
from topiclab.plans.tables import read_table
from topiclab.sources.text_table import text_table_to_documents as to_documents


def shared_documents(spark: SparkSession, data_dir: str, label_col: str = "lang") -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return to_documents(docs, key_col="doc_id", text_col="text", label_col=label_col)


def text_table_to_documents(spark, data_dir):
    docs = shared_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    return docs.join(labels, docs["doc_key"] == labels["doc_id"].cast("string"), "left").select(
        docs["doc_key"], docs["doc_id"], "labels", "body", "quality", "toxic")


def language_id_holdout(spark, data_dir):
    """Fit on doc_id mod 5 != 0 with language as label; predict the rest."""
    td = feat.tokenize_documents(shared_documents(spark, data_dir))
    fold = evaluation.fold_of("doc_id")
    model = bayes.fit(td.where(fold != 0))
    test = td.where(fold == 0)
    preds = bayes.best_labels(model, test, ["row_key"])
    return test.select("row_key", "doc_id").join(preds, "row_key").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "label", "score")


# ---------------------------------------------- equivalent SQL (DuckDB)
TEXT_TABLE_TO_DOCUMENTS_SQL = r"""
SELECT CAST(d.doc_id AS VARCHAR) AS doc_key, CAST(d.doc_id AS VARCHAR) AS doc_id,
       CASE WHEN d.lang IS NULL THEN CAST([] AS VARCHAR[]) ELSE [d.lang] END AS labels,
       COALESCE(d.text, '') AS body, l.quality, l.toxic
FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
"""
