"""Newswire jobs over a data folder holding ``newswire_articles``,
``newswire_sgml`` and ``query_texts``.

The newswire corpus is the stories left after the topic allow-list and the
removal of unlabeled stories; every later count (N, df, vocabulary) is
taken over those rows, repeats included.  Each function takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclab.functions import text as textfn
from topiclab.functions.text import analyze, normalized_tokens, stem_tokens, word_count
from topiclab.operators import bayes, evaluation
from topiclab.operators import features as feat
from topiclab.operators.labels import DEFAULT_TOPICS, drop_unlabeled, first_label, keep_topics, topic_code_counts
from topiclab.plans.tables import one_row, read_table
from topiclab.session import materialize
from topiclab.sources import newswire as src
from topiclab.sources.rows import file_row_key, well_formed_only

SMOOTHING_VALUES = (0.25, 0.5, 1.0, 2.0, 4.0)


# ------------------------------------------------------------ documents
def newswire_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.articles_to_documents(read_table(spark, data_dir, "newswire_articles"))


def newswire_corpus(spark: SparkSession, data_dir: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Allowed topics only, unlabeled stories dropped (with body)."""
    return drop_unlabeled(keep_topics(newswire_documents(spark, data_dir), topics))


def newswire_term_docs(spark: SparkSession, data_dir: str, persist: bool = True) -> DataFrame:
    """Term documents of the newswire corpus, written once to the checkpoint folder."""
    td = feat.tokenize_documents(
        newswire_corpus(spark, data_dir).select("row_key", "doc_key", "doc_id", "labels", "body"))
    return materialize(td, "newswire-term-docs") if persist else td


def newswire_model(spark: SparkSession, data_dir: str) -> bayes.TopicModel:
    # fit writes the term documents itself; tokenize once, inside it.
    return bayes.fit(newswire_term_docs(spark, data_dir, persist=False))


def query_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted texts as term documents keyed by ``query_id`` (NULL text as "")."""
    q = read_table(spark, data_dir, "query_texts")
    return q.select("query_id", analyze("text").alias("terms"))


# ------------------------------------------------------------- queries
def newswire_articles_to_documents(spark, data_dir):
    return newswire_documents(spark, data_dir).select("doc_key", "doc_id", "labels", "body")


def keep_topics_query(spark, data_dir):
    return keep_topics(newswire_documents(spark, data_dir)).select("doc_key", "doc_id", "labels")


def drop_unlabeled_query(spark, data_dir):
    return newswire_corpus(spark, data_dir).select("doc_key", "doc_id", "labels", "body")


def first_label_query(spark, data_dir):
    return keep_topics(newswire_documents(spark, data_dir)).select(
        "doc_key", "doc_id", first_label("labels").alias("label"))


def tokenize_documents(spark, data_dir):
    return newswire_term_docs(spark, data_dir, persist=False).select("doc_key", "doc_id", "labels", "terms")


def drop_numeric_terms(spark, data_dir):
    """Analysed terms of the corpus with the numeric-term rule applied last."""
    docs = newswire_corpus(spark, data_dir)
    stemmed = stem_tokens(normalized_tokens("body"))
    return docs.select("doc_key", textfn.drop_numeric_terms(stemmed).alias("terms"))


def token_stems(spark, data_dir):
    """Every distinct normalized token with its stem and occurrence count."""
    docs = newswire_corpus(spark, data_dir)
    counts = docs.select(feat.explode_terms(normalized_tokens("body"), "token")).where(
        F.col("token").isNotNull()).groupBy("token").agg(
        F.count("*").alias("n"))
    return counts.select("token", F.get(stem_tokens(F.array("token")), 0).alias("stem"), "n")


def word_counts(spark, data_dir):
    docs = newswire_documents(spark, data_dir)
    return docs.select("doc_id", word_count("body").alias("n_words")).where(F.col("n_words") > 1)


def newswire_topic_counts(spark, data_dir):
    return topic_code_counts(read_table(spark, data_dir, "newswire_articles")).select(
        "topic", "n_rows", "n_first", "allowed")


def corpus_counts(spark, data_dir):
    td = newswire_term_docs(spark, data_dir)
    base = td.agg(
        F.count("*").alias("n_documents"),
        F.sum(F.size("terms")).alias("n_tokens"),
        F.count(F.get("labels", 0)).alias("n_examples"),
    ).first()
    doc_freq = feat.document_frequency(td).agg(
        F.count("*").alias("v"), F.count(F.when(F.col("df") >= feat.DEFAULT_MIN_DF, 1)).alias("k")).first()
    n_terms, n_kept = doc_freq["v"], doc_freq["k"]
    n_labels = td.select(feat.explode_terms("labels", "l")).where(F.col("l").isNotNull()).distinct().count()
    n_classes = td.select(F.get("labels", 0).alias("l")).distinct().count()
    return one_row(spark, {
        "n_documents": base["n_documents"], "n_tokens": int(base["n_tokens"] or 0), "n_terms": n_terms,
        "n_kept_terms": n_kept, "n_labels": n_labels, "n_classes": n_classes, "n_examples": base["n_examples"],
    }, "n_documents bigint, n_tokens bigint, n_terms bigint, n_kept_terms bigint, "
       "n_labels bigint, n_classes bigint, n_examples bigint")


def vocabulary(spark, data_dir):
    return feat.vocabulary(newswire_term_docs(spark, data_dir))


def label_dictionary(spark, data_dir):
    return feat.label_dictionary(newswire_corpus(spark, data_dir))


def document_frequency(spark, data_dir):
    return feat.document_frequency(newswire_term_docs(spark, data_dir))


def _idf(td: DataFrame) -> DataFrame:
    return feat.inverse_document_frequency(feat.document_frequency(td), td.count())


def inverse_document_frequency(spark, data_dir):
    return materialize(_idf(newswire_term_docs(spark, data_dir)), "idf")


def term_frequency(spark, data_dir):
    td = newswire_term_docs(spark, data_dir)
    return feat.term_frequency(td, _idf(td), ["row_key", "doc_key"]).select("doc_key", "term", "n", "tf")


def tfidf(spark, data_dir):
    td = newswire_term_docs(spark, data_dir)
    return feat.tfidf(td, _idf(td), ["row_key", "doc_key"]).select("doc_key", "term", "tf", "x")


def _vectors(spark, data_dir):
    td = newswire_term_docs(spark, data_dir)
    idf = materialize(_idf(td), "idf")
    vocab = feat.vocabulary(td)
    weights = feat.tfidf(td, idf, ["row_key"])
    vec = feat.vectorize(td, weights, vocab, vocab.count(), ["row_key"])
    return td, vec


def vectorize(spark, data_dir):
    td, vec = _vectors(spark, data_dir)
    return td.select("row_key", "doc_key").join(vec, "row_key").select("doc_key", "size", "indices", "weights")


def _training_set(spark, data_dir):
    td, vec = _vectors(spark, data_dir)
    labels = feat.label_dictionary(td)
    examples = td.select("row_key", "doc_key", first_label("labels").alias("label")).where(
        F.col("label").isNotNull())
    return examples.join(labels, "label").join(vec, "row_key")


def training_set(spark, data_dir):
    return _training_set(spark, data_dir).select("doc_key", "label", "label_id", "size", "indices", "weights")


def dictionary_decode(spark, data_dir):
    """The labels behind the label ids of the training set."""
    labels = label_dictionary(spark, data_dir)
    used = newswire_corpus(spark, data_dir).select(first_label("labels").alias("label")).distinct()
    ids = used.join(labels, "label").select("label_id")
    return ids.join(labels, "label_id").select("label_id", "label")


def dictionary_encode(spark, data_dir):
    vocab = feat.vocabulary(newswire_term_docs(spark, data_dir))
    terms = query_texts(spark, data_dir).select(feat.explode_terms("terms")).where(
        F.col("term").isNotNull()).distinct()
    return terms.join(vocab, "term", "left").select("term", "term_id")


def term_collection_frequency(spark, data_dir):
    return feat.collection_frequency(newswire_term_docs(spark, data_dir)).select("term", "cf", "df")


def pruned_vocabulary_sizes(spark, data_dir):
    """Terms and token occurrences surviving each minimum df from 1 to 10."""
    cf = feat.collection_frequency(newswire_term_docs(spark, data_dir))
    aggs = []
    for m in range(1, 11):
        keep = F.col("df") >= m
        aggs += [F.count(F.when(keep, 1)).alias(f"t{m}"),
                 F.coalesce(F.sum(F.when(keep, F.col("cf"))), F.lit(0)).cast("bigint").alias(f"k{m}")]
    wide = cf.agg(*aggs)
    stack = "stack(10, " + ", ".join(f"{m}, t{m}, k{m}" for m in range(1, 11)) + ") as (min_df, n_terms, n_tokens)"
    return wide.selectExpr(stack).select(
        F.col("min_df").cast("int"), F.col("n_terms").cast("bigint"), F.col("n_tokens").cast("bigint"))


def empty_vector_documents(spark, data_dir):
    td = newswire_term_docs(spark, data_dir)
    idf = _idf(td)
    with_kept = td.select("row_key", feat.explode_terms("terms")).join(
        idf.select("term"), "term", "left_semi").select("row_key").distinct()
    return td.join(with_kept, "row_key", "left_anti").select(
        "doc_key", "doc_id", first_label("labels").alias("label"), F.size("terms").cast("bigint").alias("n_terms"))


# --------------------------------------------------------------- model
def naive_bayes_train(spark, data_dir):
    return newswire_model(spark, data_dir).class_term_table().select("label", "term", "s", "theta")


def class_priors(spark, data_dir):
    return newswire_model(spark, data_dir).class_table().select("label", "n_docs", "log_prior", "log_norm")


def class_term_log_probs(spark, data_dir):
    model = newswire_model(spark, data_dir)
    return model.class_term_table().join(model.vocabulary, "term").select(
        "label", "term_id", F.col("theta").alias("log_prob"))


def top_terms_per_class(spark, data_dir, k: int = 10):
    from pyspark.sql import Window
    model = newswire_model(spark, data_dir)
    w = Window.partitionBy("label").orderBy(F.col("s").desc(), F.col("term"))
    return model.class_terms.select("label", "term", "s", F.row_number().over(w).alias("position")) \
        .where(F.col("position") <= k).select("label", F.col("position").cast("int"), "term", "s")


def newswire_train_then_classify(spark, data_dir):
    model = newswire_model(spark, data_dir)
    return bayes.best_labels(model, query_texts(spark, data_dir), ["query_id"], distinct_keys=True)


def model_save_and_reload(spark, data_dir, path: str | None = None):
    """Fit, write the model, load it back and label the submitted texts."""
    from topiclab.session import scratch_path
    model = newswire_model(spark, data_dir)
    path = path or scratch_path(spark, "newswire-model")
    model.save(path)
    # A new session shares nothing with the one that trained the model.
    fresh = spark.newSession()
    reloaded = bayes.TopicModel.load(fresh, path)
    return bayes.best_labels(reloaded, query_texts(fresh, data_dir), ["query_id"], distinct_keys=True)


def query_tfidf(spark, data_dir):
    td = newswire_term_docs(spark, data_dir)
    return feat.tfidf(query_texts(spark, data_dir), _idf(td), ["query_id"]).select("query_id", "term", "x")


def predict_top_k_labels(spark, data_dir, k: int = 3):
    model = newswire_model(spark, data_dir)
    return bayes.top_k_labels(model, query_texts(spark, data_dir), ["query_id"], k, distinct_keys=True).select(
        "query_id", F.col("position").cast("int"), "label", "score")


def predict_class_probabilities(spark, data_dir):
    model = newswire_model(spark, data_dir)
    return bayes.class_probabilities(model, query_texts(spark, data_dir), ["query_id"], distinct_keys=True)


def explain_predictions(spark, data_dir):
    """How much each term of a submitted text spoke for its topic over the second-best one."""
    texts = query_texts(spark, data_dir).dropDuplicates(["query_id"])
    return bayes.explain_labels(newswire_model(spark, data_dir), texts, ["query_id"])


def query_unknown_term_share(spark, data_dir):
    """Per submitted text: its terms, those in the training K, the unknown share."""
    td = newswire_term_docs(spark, data_dir)
    kept = _idf(td).select("term")
    q = read_table(spark, data_dir, "query_texts")
    texts = q.select(file_row_key(q).alias("row_key"), "query_id", analyze("text").alias("terms"))
    n_kept = texts.select("row_key", feat.explode_terms("terms")).join(kept, "term", "left_semi") \
        .groupBy("row_key").agg(F.count("*").alias("n_kept"))
    per_row = texts.join(n_kept, "row_key", "left").select(
        "query_id", F.size("terms").cast("bigint").alias("n_terms"),
        F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"))
    # Resent copies of a request are identical, so any copy's counts do.
    per_query = per_row.groupBy("query_id").agg(F.max("n_terms").alias("n_terms"), F.max("n_kept").alias("n_kept"))
    return per_query.select(
        "query_id", "n_terms", "n_kept",
        F.when(F.col("n_terms") > 0, (F.col("n_terms") - F.col("n_kept")) / F.col("n_terms")).alias("unknown_share"))


def naive_bayes_predict(spark, data_dir):
    """Label every story of the SGML archive's .sgm files with the newswire model."""
    model = newswire_model(spark, data_dir)
    records = src.only_sgm_files(read_table(spark, data_dir, "newswire_sgml"))
    docs = src.sgml_scan(records, mode="drop")
    texts = docs.select("row_key", "file_name", "byte_offset", analyze("body").alias("terms"))
    preds = bayes.best_labels(model, texts, ["row_key"])
    return texts.select("row_key", "file_name", "byte_offset").join(preds, "row_key").select(
        "file_name", "byte_offset", "label", "score")


# ---------------------------------------------------------- evaluation
def _folds(spark, data_dir) -> DataFrame:
    td = newswire_term_docs(spark, data_dir)
    return td.withColumn("fold", evaluation.fold_of("doc_id"))


def _holdout_predictions(spark, data_dir, fold: int = 0, folded: DataFrame | None = None,
                         smoothing_values=(bayes.DEFAULT_SMOOTHING,)):
    folded = folded if folded is not None else _folds(spark, data_dir)
    train = folded.where(F.col("fold") != fold).drop("fold")
    test = folded.where(F.col("fold") == fold).drop("fold")
    model = bayes.fit(train, stored=True)
    labeled = test.where(F.get("labels", 0).isNotNull())
    vectors = materialize(bayes.text_vectors(model, labeled, ["row_key"]), "text-vectors") if len(smoothing_values) > 1 else None
    out = [(lam, evaluation.predict_rows(model.with_smoothing(lam), test, vectors)) for lam in smoothing_values]
    return model, train, out


def holdout_accuracy(spark, data_dir):
    model, train, [(_, preds)] = _holdout_predictions(spark, data_dir)
    acc = evaluation.accuracy(preds)
    return acc.select(F.lit(model.n_docs).cast("bigint").alias("n_train"), "n_test", "n_correct", "accuracy")


def confusion_counts(spark, data_dir):
    _, _, [(_, preds)] = _holdout_predictions(spark, data_dir)
    return evaluation.confusion_counts(preds)


def per_class_precision_recall(spark, data_dir):
    _, _, [(_, preds)] = _holdout_predictions(spark, data_dir)
    return evaluation.precision_recall(preds)


def cross_validated_accuracy(spark, data_dir):
    folded = _folds(spark, data_dir)
    parts = []
    for k in range(evaluation.N_FOLDS):
        _, _, [(_, preds)] = _holdout_predictions(spark, data_dir, k, folded)
        # Stored, so that the plans of all folds are never held at once.
        parts.append(materialize(evaluation.accuracy(preds).select(F.lit(k).alias("fold"), "n_test", "n_correct", "accuracy"), "fold-accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def smoothing_sweep(spark, data_dir):
    _, _, results = _holdout_predictions(spark, data_dir, smoothing_values=SMOOTHING_VALUES)
    parts = [evaluation.accuracy(p).select(F.lit(float(lam)).alias("smoothing"), "n_correct", "accuracy")
             for lam, p in results]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ archives
def sgml_records(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "newswire_sgml")


def newswire_scan(spark, data_dir):
    """Every record of the archive table, whatever its file name (drop mode)."""
    return src.sgml_scan(sgml_records(spark, data_dir), mode="drop").select(
        "file_name", "byte_offset", "doc_key", "doc_id", "labels", "body")


def newswire_directory_scan(spark, data_dir):
    """Records of ``*.sgm`` files only (drop mode)."""
    return src.sgml_scan(src.only_sgm_files(sgml_records(spark, data_dir)), mode="drop").select(
        "file_name", "byte_offset", "doc_key", "doc_id", "labels", "body")


def newswire_files_scan(spark, folder, mode: str = "drop"):
    """Stories of all ``*.sgm`` files of a folder of raw archive files."""
    return src.sgml_scan(src.read_sgml_files(spark, folder), mode).select(
        "file_name", "byte_offset", "doc_key", "doc_id", "labels", "body")


def newswire_quarantine(spark, data_dir, path: str | None = None):
    """Malformed records of ``*.sgm`` files, written with their bytes to a folder."""
    from topiclab.session import scratch_path
    bad = src.sgml_quarantine(src.only_sgm_files(sgml_records(spark, data_dir)))
    path = path or scratch_path(spark, "newswire-quarantine")
    bad.write.mode("error").parquet(path)
    return spark.read.parquet(path).select("file_name", "byte_offset")


def newswire_topic_model_build(spark, data_dir, path: str | None = None):
    """SGML archive to a topic model over the allowed codes, stored; returns its class table."""
    from topiclab.session import scratch_path
    path = path or scratch_path(spark, "newswire-model")
    parsed = src.parse_stories(src.only_sgm_files(sgml_records(spark, data_dir)))
    parsed = materialize(parsed.withColumn("record", F.when(~F.col("well_formed"), F.col("record"))), "newswire-stories")
    bad = parsed.where(~F.col("well_formed")).select("file_name", "byte_offset", "record")
    bad.write.mode("error").parquet(f"{path}/quarantine")
    docs = well_formed_only(parsed, "drop", "newswire record")
    corpus = drop_unlabeled(keep_topics(docs))
    td = feat.tokenize_documents(corpus.select("row_key", "doc_key", "doc_id", "labels", "body"))
    model = bayes.fit(td)
    model.save(path)
    return model.class_table()


def term_docs_upsert(spark, data_dir, path: str | None = None, n_batches: int = 3):
    """Merge the stories into a keyed store in several batches; returns the store.

    The stories are split into ``n_batches`` by id and merged one batch
    after the other; the store keeps the newest version of each id.
    """
    from topiclab.session import scratch_path
    from topiclab.sources import store
    path = path or scratch_path(spark, "newswire-store")
    docs = keep_topics(newswire_documents(spark, data_dir))
    tokenized = docs.select("doc_id", "labels", analyze("body").alias("terms"), "article_ts", "body")
    tokenized = materialize(tokenized, "newswire-upsert-input")
    for b in range(n_batches):
        batch = tokenized.where(F.pmod(F.xxhash64("doc_id", "article_ts"), F.lit(n_batches)) == b)
        store.upsert_latest(batch, path)
    return store.read_upsert_store(spark, path)


# ------------------------------------------------------------- sketches
def approx_vocabulary_size(spark, data_dir):
    from topiclab.operators import sketches
    return sketches.approx_vocabulary_size(newswire_term_docs(spark, data_dir))


def approx_top_terms(spark, data_dir):
    from topiclab.operators import sketches
    return sketches.approx_top_terms(newswire_term_docs(spark, data_dir))


def doc_length_quantiles(spark, data_dir):
    from topiclab.operators import sketches
    return sketches.length_quantiles(newswire_term_docs(spark, data_dir))


# ---------------------------------------------- equivalent SQL (DuckDB)
# Plain SQL statements of what some of the jobs above return, over the same
# tables registered as views under their names; tests compare the two.
_ALLOWED_SQL = "[" + ", ".join(f"'{t}'" for t in DEFAULT_TOPICS) + "]"

NEWSWIRE_DOCUMENTS_SQL = r"""
SELECT CAST(newid AS VARCHAR) AS doc_key,
       CAST(newid AS VARCHAR) AS doc_id,
       COALESCE(topics, CAST([] AS VARCHAR[])) AS labels,
       regexp_replace(COALESCE(body, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
FROM newswire_articles
"""

KEEP_TOPICS_SQL = r"""
WITH f AS (
  SELECT CAST(newid AS VARCHAR) AS id,
         list_filter(COALESCE(topics, CAST([] AS VARCHAR[])), lambda x: list_contains(ALLOWED, x)) AS l,
         regexp_replace(COALESCE(body, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
  FROM newswire_articles)
SELECT id AS doc_key, id AS doc_id, list_filter(l, lambda x, i: list_position(l, x) = i) AS labels
FROM f
""".replace("ALLOWED", _ALLOWED_SQL)

DROP_UNLABELED_SQL = r"""
WITH f AS (
  SELECT CAST(newid AS VARCHAR) AS id,
         list_filter(COALESCE(topics, CAST([] AS VARCHAR[])), lambda x: list_contains(ALLOWED, x)) AS l,
         regexp_replace(COALESCE(body, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
  FROM newswire_articles)
SELECT id AS doc_key, id AS doc_id, list_filter(l, lambda x, i: list_position(l, x) = i) AS labels, body
FROM f
WHERE len(l) > 0
""".replace("ALLOWED", _ALLOWED_SQL)

FIRST_LABEL_SQL = r"""
SELECT CAST(newid AS VARCHAR) AS doc_key, CAST(newid AS VARCHAR) AS doc_id,
       list_filter(COALESCE(topics, CAST([] AS VARCHAR[])), lambda x: list_contains(ALLOWED, x))[1] AS label
FROM newswire_articles
""".replace("ALLOWED", _ALLOWED_SQL)

WORD_COUNTS_SQL = r"""
WITH b AS (
  SELECT CAST(newid AS VARCHAR) AS doc_id,
         regexp_replace(COALESCE(body, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
  FROM newswire_articles),
c AS (
  SELECT doc_id,
         CASE WHEN body = '' THEN 1
              WHEN regexp_replace(body, '[ \t\n\x0B\f\r]+$', '') = '' THEN 0
              ELSE len(regexp_split_to_array(regexp_replace(body, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+'))
         END AS n_words
  FROM b)
SELECT doc_id, CAST(n_words AS BIGINT) AS n_words FROM c WHERE n_words > 1
"""

NEWSWIRE_TOPIC_COUNTS_SQL = r"""
WITH r AS (
  SELECT row_number() OVER () AS rid, COALESCE(topics, CAST([] AS VARCHAR[])) AS t FROM newswire_articles),
e AS (
  SELECT DISTINCT rid, topic, first FROM (SELECT rid, unnest(t) AS topic, t[1] AS first FROM r))
SELECT topic,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE topic = first) AS BIGINT) AS n_first,
       list_contains(ALLOWED, topic) AS allowed
FROM e
WHERE topic IS NOT NULL
GROUP BY topic
""".replace("ALLOWED", _ALLOWED_SQL)
