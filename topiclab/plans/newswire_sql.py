"""Plain SQL (DuckDB) statements of what the newswire jobs return.

They restate the analyser, weights and model in SQL over the same tables
(registered as views under their names), so each job can be checked against
a computation that shares no code with it: tokens come from the same
pattern (RE2 here, Java regex in Spark), and Porter's algorithm is written
again as a chain of SQL steps over the distinct tokens.
"""

from __future__ import annotations

from topiclab.functions.text import STOP_WORDS, TOKEN_PATTERN as _POSSESSIVE_PATTERN
from topiclab.operators.labels import DEFAULT_TOPICS

#: DuckDB's matcher knows no possessive quantifiers and needs none.
TOKEN_PATTERN = _POSSESSIVE_PATTERN.replace("++", "+").replace("*+", "*")


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(words) -> str:
    return "[" + ", ".join(_quote(w) for w in words) + "]"


ALLOWED = _list(DEFAULT_TOPICS)
STOP = _list(STOP_WORDS)
EDGE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

# Consonant/vowel pattern of a lowercased word: 'v' for a, e, i, o, u and for
# a y after a consonant, 'c' otherwise.  The fold starts from a sentinel so a
# leading y counts as a consonant.
_CV = ("substr(list_reduce(['^'] || string_split({w}, ''), lambda acc, ch: acc || "
       "CASE WHEN ch IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
       "WHEN ch = 'y' THEN (CASE WHEN right(acc, 1) = 'c' THEN 'v' ELSE 'c' END) ELSE 'c' END), 2)")


def _cv(w: str) -> str:
    return _CV.format(w=w)


def _m(p: str, n: str) -> str:
    """Measure of the first n letters: number of vowel-consonant pairs."""
    return f"((length(left({p}, {n})) - length(replace(left({p}, {n}), 'vc', ''))) // 2)"


def _cvc(w: str, p: str, n: str) -> str:
    """First n letters end consonant-vowel-consonant, the last not w, x, y."""
    return (f"({n} >= 3 AND substr({p}, {n} - 2, 3) = 'cvc' "
            f"AND substr({w}, {n}, 1) NOT IN ('w', 'x', 'y'))")


def _rules(w: str, p: str, rules, min_m: int) -> str:
    whens = []
    for suffix, repl in rules:
        stem_len = f"(length({w}) - {len(suffix)})"
        whens.append(f"WHEN ends_with({w}, {_quote(suffix)}) THEN (CASE WHEN {_m(p, stem_len)} > {min_m} "
                     f"THEN left({w}, {stem_len}) || {_quote(repl)} ELSE {w} END)")
    return "CASE " + " ".join(whens) + f" ELSE {w} END"


# Porter's suffix lists (with the later bli and logi rules), in the order the
# algorithm tries them; within one step at most one suffix can match per
# second-to-last letter, and the first match decides.
_STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
          ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
          ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
          ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
          ("logi", "log")]
_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
          ("ness", "")]
_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ou", "ism",
          "ate", "iti", "ous", "ive", "ize"]


def _step4(w: str, p: str) -> str:
    whens = [f"WHEN ends_with({w}, 'ion') AND substr({w}, length({w}) - 3, 1) IN ('s', 't') "
             f"THEN (CASE WHEN {_m(p, f'(length({w}) - 3)')} > 1 THEN left({w}, length({w}) - 3) ELSE {w} END)"]
    for suffix in _STEP4:
        n = f"(length({w}) - {len(suffix)})"
        whens.append(f"WHEN ends_with({w}, {_quote(suffix)}) THEN "
                     f"(CASE WHEN {_m(p, n)} > 1 THEN left({w}, {n}) ELSE {w} END)")
    return "CASE " + " ".join(whens) + f" ELSE {w} END"


def porter_ctes(source: str, prefix: str) -> str:
    """CTEs turning ``source(token)`` (distinct tokens) into ``{prefix}_stems(token, stem)``."""
    n = "length(w)"
    s = {k: f"{prefix}_{k}" for k in ("s0", "s1", "s1p", "s2", "s2p", "s3", "s3p", "s4", "s4p", "s5", "s5p",
                                      "s6", "s6p", "s7", "s7p", "s8", "stems")}
    return f"""
{s['s0']} AS (SELECT token, token AS w FROM {source}),
{s['s1']} AS (SELECT token, CASE WHEN length(w) <= 2 THEN w
         WHEN ends_with(w, 'sses') OR ends_with(w, 'ies') THEN left(w, length(w) - 2)
         WHEN ends_with(w, 's') AND substr(w, length(w) - 1, 1) <> 's' THEN left(w, length(w) - 1)
         ELSE w END AS w FROM {s['s0']}),
{s['s1p']} AS (SELECT token, w, {_cv('w')} AS p FROM {s['s1']}),
{s['s2']} AS (SELECT token,
         CASE WHEN length(token) <= 2 THEN w
              WHEN ends_with(w, 'eed') THEN (CASE WHEN {_m('p', f'({n} - 3)')} > 0 THEN left(w, {n} - 1) ELSE w END)
              WHEN ends_with(w, 'ed') AND contains(left(p, {n} - 2), 'v') THEN left(w, {n} - 2)
              WHEN ends_with(w, 'ing') AND contains(left(p, {n} - 3), 'v') THEN left(w, {n} - 3)
              ELSE w END AS w,
         length(token) > 2 AND NOT ends_with(w, 'eed') AND (
              (ends_with(w, 'ed') AND contains(left(p, {n} - 2), 'v'))
              OR (ends_with(w, 'ing') AND contains(left(p, {n} - 3), 'v'))) AS fix
       FROM {s['s1p']}),
{s['s2p']} AS (SELECT token, w, fix, {_cv('w')} AS p FROM {s['s2']}),
{s['s3']} AS (SELECT token, CASE WHEN NOT fix THEN w
              WHEN ends_with(w, 'at') OR ends_with(w, 'bl') OR ends_with(w, 'iz') THEN w || 'e'
              WHEN {n} >= 2 AND right(w, 1) = substr(w, {n} - 1, 1) AND right(p, 1) = 'c'
                   THEN (CASE WHEN right(w, 1) IN ('l', 's', 'z') THEN w ELSE left(w, {n} - 1) END)
              WHEN {_m('p', n)} = 1 AND {_cvc('w', 'p', n)} THEN w || 'e'
              ELSE w END AS w
       FROM {s['s2p']}),
{s['s3p']} AS (SELECT token, w, {_cv('w')} AS p FROM {s['s3']}),
{s['s4']} AS (SELECT token, CASE WHEN length(token) > 2 AND ends_with(w, 'y') AND contains(left(p, {n} - 1), 'v')
              THEN left(w, {n} - 1) || 'i' ELSE w END AS w FROM {s['s3p']}),
{s['s4p']} AS (SELECT token, w, {_cv('w')} AS p FROM {s['s4']}),
{s['s5']} AS (SELECT token, CASE WHEN length(token) <= 2 THEN w ELSE {_rules('w', 'p', _STEP2, 0)} END AS w
       FROM {s['s4p']}),
{s['s5p']} AS (SELECT token, w, {_cv('w')} AS p FROM {s['s5']}),
{s['s6']} AS (SELECT token, CASE WHEN length(token) <= 2 THEN w ELSE {_rules('w', 'p', _STEP3, 0)} END AS w
       FROM {s['s5p']}),
{s['s6p']} AS (SELECT token, w, {_cv('w')} AS p FROM {s['s6']}),
{s['s7']} AS (SELECT token, CASE WHEN length(token) <= 2 THEN w ELSE {_step4('w', 'p')} END AS w FROM {s['s6p']}),
{s['s7p']} AS (SELECT token, w, {_cv('w')} AS p FROM {s['s7']}),
{s['s8']} AS (SELECT token, p, CASE WHEN length(token) > 2 AND ends_with(w, 'e') AND (
              {_m('p', f'({n} - 1)')} > 1 OR ({_m('p', f'({n} - 1)')} = 1 AND NOT {_cvc('w', 'p', f'({n} - 1)')}))
              THEN left(w, {n} - 1) ELSE w END AS w FROM {s['s7p']}),
{s['stems']} AS (SELECT token, CASE WHEN length(token) > 2 AND ends_with(w, 'll') AND {_m('p', n)} > 1
              THEN left(w, {n} - 1) ELSE w END AS stem FROM {s['s8']})
"""


def _tokens(text: str) -> str:
    """Normalized tokens (before stemming) of a text column, in text order."""
    return (f"list_filter(list_transform(list_filter(regexp_extract_all(COALESCE({text}, ''), "
            f"{_quote(TOKEN_PATTERN)}), lambda t: length(t) <= 255 AND NOT regexp_matches(t, '^_+$')), "
            f"lambda t: lower(regexp_replace(t, '[''’][sS]$', ''))), lambda t: NOT list_contains({STOP}, t))")


def analysed(rows: str, text: str, prefix: str) -> str:
    """CTEs giving ``{prefix}_terms(rid, terms)`` for ``rows(rid, {text})``.

    Terms keep text order and repeats; rows without terms get ``[]``.
    """
    return f"""
{prefix}_toks AS (SELECT rid, {_tokens(text)} AS toks FROM {rows}),
{prefix}_pos AS (SELECT rid, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM {prefix}_toks),
{prefix}_distinct AS (SELECT DISTINCT token FROM {prefix}_pos),
{porter_ctes(prefix + '_distinct', prefix).strip()},
{prefix}_stemmed AS (
  SELECT p.rid, list(s.stem ORDER BY p.pos) FILTER (WHERE NOT regexp_matches(s.stem, '[0-9.]')) AS terms
  FROM {prefix}_pos p JOIN {prefix}_stems s ON p.token = s.token GROUP BY p.rid),
{prefix}_terms AS (
  SELECT r.rid, COALESCE(t.terms, CAST([] AS VARCHAR[])) AS terms
  FROM {rows} r LEFT JOIN {prefix}_stemmed t ON r.rid = t.rid)
"""


# ------------------------------------------------------------ building blocks
_TRIM = f"regexp_replace(COALESCE(body, ''), {EDGE}, '', 'g')"

# The newswire corpus: allowed codes kept once in order, unlabeled rows dropped.
CORPUS = f"""
filtered AS (
  SELECT CAST(newid AS VARCHAR) AS doc_id,
         list_filter(COALESCE(topics, CAST([] AS VARCHAR[])), lambda x: list_contains({ALLOWED}, x)) AS l,
         {_TRIM} AS body
  FROM newswire_articles),
corpus AS (
  SELECT row_number() OVER () AS rid, doc_id, list_filter(l, lambda x, i: list_position(l, x) = i) AS labels, body
  FROM filtered WHERE len(l) > 0)"""

TERM_DOCS = CORPUS + "," + analysed("corpus", "body", "nt") + """,
nt AS (SELECT c.rid, c.doc_id AS doc_key, c.doc_id, c.labels, t.terms FROM corpus c JOIN nt_terms t USING (rid))"""

WEIGHTS = TERM_DOCS + """,
n_docs AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM nt),
dfs AS (SELECT term, count(DISTINCT doc_id) AS df FROM (SELECT doc_id, unnest(terms) AS term FROM nt) GROUP BY term),
idf AS (SELECT term, df, n / df AS idf FROM dfs, n_docs WHERE df > 3),
bag AS (SELECT rid, term, count(*) AS n FROM (SELECT rid, unnest(terms) AS term FROM nt) GROUP BY rid, term),
tf AS (SELECT b.rid, b.term, b.n, b.n / sum(b.n) OVER (PARTITION BY b.rid) AS tf, i.idf
       FROM bag b JOIN idf i USING (term)),
x AS (SELECT rid, term, n, tf, tf * idf AS x FROM tf)"""

MODEL = WEIGHTS + """,
vsize AS (SELECT count(*) AS v FROM dfs),
ex AS (SELECT rid, labels[1] AS label FROM nt),
s AS (SELECT e.label, x.term, sum(x.x) AS s FROM x JOIN ex e USING (rid) GROUP BY e.label, x.term),
cls AS (SELECT label, count(*) AS n_docs FROM ex GROUP BY label),
mc AS (SELECT sum(n_docs) AS m, count(*) AS c FROM cls),
norms AS (
  SELECT c.label, c.n_docs, ln(c.n_docs + 1) - ln(mc.m + mc.c) AS log_prior,
         ln(COALESCE(ss.sum_s, 0) + v.v) AS log_norm
  FROM cls c CROSS JOIN mc CROSS JOIN vsize v
  LEFT JOIN (SELECT label, sum(s) AS sum_s FROM s GROUP BY label) ss USING (label))"""

QUERIES = MODEL + """,
qt AS (SELECT row_number() OVER () AS rid, query_id, text
       FROM (SELECT DISTINCT ON (query_id) query_id, text FROM query_texts)),""" + analysed("qt", "text", "q") + """,
qbag AS (SELECT rid, term, count(*) AS n FROM (SELECT rid, unnest(terms) AS term FROM q_terms) GROUP BY rid, term),
qx AS (SELECT b.rid, b.term, b.n / sum(b.n) OVER (PARTITION BY b.rid) * i.idf AS x
       FROM qbag b JOIN idf i USING (term)),
scores AS (
  SELECT q.rid, q.query_id, c.label,
         c.log_prior + COALESCE(sum(qx.x * (ln(COALESCE(s.s, 0) + 1) - c.log_norm)), 0) AS score
  FROM qt q CROSS JOIN norms c
  LEFT JOIN qx ON qx.rid = q.rid
  LEFT JOIN s ON s.label = c.label AND s.term = qx.term
  GROUP BY q.rid, q.query_id, c.label, c.log_prior),
ranked AS (
  SELECT query_id, label, score,
         row_number() OVER (PARTITION BY rid ORDER BY round(score, 9) DESC, label) AS position
  FROM scores)"""


# ----------------------------------------------------------------- statements
TOKENIZE_DOCUMENTS_SQL = f"WITH {TERM_DOCS}\nSELECT doc_key, doc_id, labels, terms FROM nt"

DROP_NUMERIC_TERMS_SQL = f"WITH {TERM_DOCS}\nSELECT doc_key, terms FROM nt"

TOKEN_STEMS_SQL = f"""WITH {TERM_DOCS}
SELECT p.token, s.stem, count(*) AS n FROM nt_pos p JOIN nt_stems s USING (token) GROUP BY p.token, s.stem"""

DOCUMENT_FREQUENCY_SQL = f"WITH {WEIGHTS}\nSELECT term, df FROM dfs"

INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {WEIGHTS}\nSELECT term, df, idf FROM idf"

VOCABULARY_SQL = f"""WITH {TERM_DOCS}
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
FROM (SELECT DISTINCT unnest(terms) AS term FROM nt)"""

LABEL_DICTIONARY_SQL = f"""WITH {TERM_DOCS}
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
FROM (SELECT DISTINCT unnest(labels) AS label FROM nt)"""

CORPUS_COUNTS_SQL = f"""WITH {WEIGHTS}
SELECT (SELECT count(*) FROM nt) AS n_documents,
       (SELECT COALESCE(sum(len(terms)), 0) FROM nt) AS n_tokens,
       (SELECT count(*) FROM dfs) AS n_terms,
       (SELECT count(*) FROM idf) AS n_kept_terms,
       (SELECT count(DISTINCT l) FROM (SELECT unnest(labels) AS l FROM nt)) AS n_labels,
       (SELECT count(DISTINCT labels[1]) FROM nt) AS n_classes,
       (SELECT count(labels[1]) FROM nt) AS n_examples"""

TERM_COLLECTION_FREQUENCY_SQL = f"""WITH {WEIGHTS}
SELECT c.term, c.cf, d.df
FROM (SELECT term, count(*) AS cf FROM (SELECT unnest(terms) AS term FROM nt) GROUP BY term) c JOIN dfs d USING (term)"""

PRUNED_VOCABULARY_SIZES_SQL = f"""WITH {WEIGHTS},
cf AS (SELECT term, count(*) AS cf FROM (SELECT unnest(terms) AS term FROM nt) GROUP BY term)
SELECT CAST(m.min_df AS INTEGER) AS min_df,
       count(d.term) AS n_terms, CAST(COALESCE(sum(c.cf), 0) AS BIGINT) AS n_tokens
FROM range(1, 11) AS m(min_df)
LEFT JOIN dfs d ON d.df >= m.min_df LEFT JOIN cf c ON c.term = d.term
GROUP BY m.min_df"""

TERM_FREQUENCY_SQL = f"""WITH {WEIGHTS}
SELECT nt.doc_key, x.term, x.n, x.tf FROM x JOIN nt USING (rid)"""

TFIDF_SQL = f"""WITH {WEIGHTS}
SELECT nt.doc_key, x.term, x.tf, x.x FROM x JOIN nt USING (rid)"""

EMPTY_VECTOR_DOCUMENTS_SQL = f"""WITH {WEIGHTS}
SELECT doc_key, doc_id, labels[1] AS label, CAST(len(terms) AS BIGINT) AS n_terms
FROM nt WHERE rid NOT IN (SELECT rid FROM x)"""

CLASS_PRIORS_SQL = f"WITH {MODEL}\nSELECT label, n_docs, log_prior, log_norm FROM norms"

NAIVE_BAYES_TRAIN_SQL = f"""WITH {MODEL}
SELECT s.label, s.term, s.s, ln(s.s + 1) - n.log_norm AS theta FROM s JOIN norms n USING (label)"""

CLASS_TERM_LOG_PROBS_SQL = f"""WITH {MODEL},
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM dfs)
SELECT s.label, v.term_id, ln(s.s + 1) - n.log_norm AS log_prob
FROM s JOIN norms n USING (label) JOIN vocab v USING (term)"""

TOP_TERMS_PER_CLASS_SQL = f"""WITH {MODEL}
SELECT label, CAST(position AS INTEGER) AS position, term, s FROM (
  SELECT label, term, s, row_number() OVER (PARTITION BY label ORDER BY s DESC, term) AS position FROM s)
WHERE position <= 10"""

QUERY_TFIDF_SQL = f"""WITH {QUERIES}
SELECT qt.query_id, qx.term, qx.x FROM qx JOIN qt USING (rid)"""

QUERY_UNKNOWN_TERM_SHARE_SQL = f"""WITH {QUERIES},
kept AS (SELECT rid, count(*) AS k FROM (SELECT rid, unnest(terms) AS term FROM q_terms) JOIN idf USING (term)
         GROUP BY rid)
SELECT qt.query_id, CAST(len(t.terms) AS BIGINT) AS n_terms, CAST(COALESCE(k.k, 0) AS BIGINT) AS n_kept,
       CASE WHEN len(t.terms) > 0 THEN (len(t.terms) - COALESCE(k.k, 0)) / len(t.terms) END AS unknown_share
FROM qt JOIN q_terms t USING (rid) LEFT JOIN kept k USING (rid)"""

DICTIONARY_ENCODE_SQL = f"""WITH {QUERIES},
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM dfs)
SELECT q.term, v.term_id FROM (SELECT DISTINCT unnest(terms) AS term FROM q_terms) q LEFT JOIN vocab v USING (term)"""

NEWSWIRE_TRAIN_THEN_CLASSIFY_SQL = f"""WITH {QUERIES}
SELECT query_id, label, score FROM ranked WHERE position = 1"""

PREDICT_TOP_K_LABELS_SQL = f"""WITH {QUERIES}
SELECT query_id, CAST(position AS INTEGER) AS position, label, score FROM ranked WHERE position <= 3"""

PREDICT_CLASS_PROBABILITIES_SQL = f"""WITH {QUERIES},
shifted AS (SELECT query_id, label, exp(score - max(score) OVER (PARTITION BY query_id)) AS e FROM scores)
SELECT query_id, label, e / sum(e) OVER (PARTITION BY query_id) AS probability FROM shifted"""


# ------------------------------------------------- fit on a subset, score rows
def fit_ctes(train: str) -> str:
    """Model CTEs over ``train(rid, doc_id, labels, terms)``: idf, s, norms (with a smoothing column)."""
    return f"""
f_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM {train}),
f_dfs AS (SELECT term, count(DISTINCT doc_id) AS df FROM (SELECT doc_id, unnest(terms) AS term FROM {train})
          GROUP BY term),
f_idf AS (SELECT term, df, n / df AS idf FROM f_dfs, f_n WHERE df > 3),
f_bag AS (SELECT rid, term, count(*) AS n FROM (SELECT rid, unnest(terms) AS term FROM {train}) GROUP BY rid, term),
f_x AS (SELECT b.rid, b.term, b.n / sum(b.n) OVER (PARTITION BY b.rid) * i.idf AS x
        FROM f_bag b JOIN f_idf i USING (term)),
f_ex AS (SELECT rid, labels[1] AS label FROM {train} WHERE len(labels) > 0),
f_s AS (SELECT e.label, x.term, sum(x.x) AS s FROM f_x x JOIN f_ex e USING (rid) GROUP BY e.label, x.term),
f_cls AS (SELECT label, count(*) AS n_docs FROM f_ex GROUP BY label),
f_mc AS (SELECT sum(n_docs) AS m, count(*) AS c FROM f_cls),
f_v AS (SELECT count(*) AS v FROM f_dfs),
f_norms AS (
  SELECT c.label, l.lam, ln(c.n_docs + l.lam) - ln(mc.m + mc.c * l.lam) AS log_prior,
         ln(COALESCE(ss.sum_s, 0) + v.v * l.lam) AS log_norm
  FROM f_cls c CROSS JOIN f_mc mc CROSS JOIN f_v v CROSS JOIN smoothing l
  LEFT JOIN (SELECT label, sum(s) AS sum_s FROM f_s GROUP BY label) ss USING (label))"""


def score_ctes(rows: str) -> str:
    """``f_ranked(rid, lam, label, score, position)`` for ``rows(rid, terms)``."""
    return f"""
r_bag AS (SELECT rid, term, count(*) AS n FROM (SELECT rid, unnest(terms) AS term FROM {rows}) GROUP BY rid, term),
r_x AS (SELECT b.rid, b.term, b.n / sum(b.n) OVER (PARTITION BY b.rid) * i.idf AS x
        FROM r_bag b JOIN f_idf i USING (term)),
r_scores AS (
  SELECT q.rid, c.lam, c.label,
         c.log_prior + COALESCE(sum(x.x * (ln(COALESCE(s.s, 0) + c.lam) - c.log_norm)), 0) AS score
  FROM {rows} q CROSS JOIN f_norms c
  LEFT JOIN r_x x ON x.rid = q.rid
  LEFT JOIN f_s s ON s.label = c.label AND s.term = x.term
  GROUP BY q.rid, c.lam, c.label, c.log_prior),
f_ranked AS (
  SELECT rid, lam, label, score,
         row_number() OVER (PARTITION BY rid, lam ORDER BY round(score, 9) DESC, label) AS position
  FROM r_scores)"""


_SMOOTHING_ONE = "smoothing AS (SELECT 1.0 AS lam)"
_FOLDS = """
folded AS (SELECT *, CAST(CAST(doc_id AS BIGINT) % 5 AS INTEGER) AS fold FROM nt)"""


def _holdout(fold: str, smoothing: str = _SMOOTHING_ONE) -> str:
    return f"""{TERM_DOCS},{_FOLDS},
{smoothing},
train AS (SELECT rid, doc_id, labels, terms FROM folded WHERE fold <> {fold}),
test AS (SELECT rid, labels[1] AS actual, terms FROM folded WHERE fold = {fold}),
{fit_ctes('train')},
{score_ctes('test')},
preds AS (SELECT t.rid, r.lam, t.actual, r.label AS predicted FROM test t JOIN f_ranked r
          ON r.rid = t.rid AND r.position = 1)"""


HOLDOUT_ACCURACY_SQL = f"""WITH {_holdout('0')}
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE actual = predicted) AS n_correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM preds"""

CONFUSION_COUNTS_SQL = f"""WITH {_holdout('0')}
SELECT actual, predicted, count(*) AS n FROM preds GROUP BY actual, predicted"""

PER_CLASS_PRECISION_RECALL_SQL = f"""WITH {_holdout('0')},
labels AS (SELECT actual AS label FROM preds UNION SELECT predicted FROM preds),
counts AS (
  SELECT l.label,
         (SELECT count(*) FROM preds WHERE actual = l.label) AS n_actual,
         (SELECT count(*) FROM preds WHERE predicted = l.label) AS n_predicted,
         (SELECT count(*) FROM preds WHERE actual = l.label AND predicted = l.label) AS n_correct
  FROM labels l)
SELECT label, n_actual, n_predicted, n_correct,
       CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision_score,
       CASE WHEN n_actual > 0 THEN n_correct / n_actual END AS recall_score
FROM counts"""

SMOOTHING_SWEEP_SQL = f"""WITH {_holdout('0', 'smoothing AS (SELECT unnest([0.25, 0.5, 1.0, 2.0, 4.0]) AS lam)')}
SELECT CAST(lam AS DOUBLE) AS smoothing, count(*) FILTER (WHERE actual = predicted) AS n_correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM preds GROUP BY lam"""

CROSS_VALIDATED_ACCURACY_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH {_holdout(str(k))}
SELECT {k} AS fold, count(*) AS n_test, count(*) FILTER (WHERE actual = predicted) AS n_correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy FROM preds)"""
    for k in range(5))

_ONE_MODEL = f"""{TERM_DOCS},
{_SMOOTHING_ONE},
{fit_ctes('nt')}"""

MODEL_SAVE_AND_RELOAD_SQL = NEWSWIRE_TRAIN_THEN_CLASSIFY_SQL

PREDICT_STREAM_SQL = f"""WITH {QUERIES}
SELECT q.query_id, q.submitted_at, r.label, r.score
FROM query_texts q JOIN ranked r ON r.query_id = q.query_id AND r.position = 1"""

VECTORIZE_SQL = f"""WITH {WEIGHTS},
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM dfs),
vec AS (SELECT x.rid, list(v.term_id ORDER BY v.term_id) AS indices, list(x.x ORDER BY v.term_id) AS weights
        FROM x JOIN vocab v USING (term) GROUP BY x.rid)
SELECT nt.doc_key, CAST((SELECT count(*) FROM dfs) AS INTEGER) AS size,
       COALESCE(vec.indices, CAST([] AS INTEGER[])) AS indices, COALESCE(vec.weights, CAST([] AS DOUBLE[])) AS weights
FROM nt LEFT JOIN vec USING (rid)"""

TRAINING_SET_SQL = f"""WITH {WEIGHTS},
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM dfs),
labs AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
         FROM (SELECT DISTINCT unnest(labels) AS label FROM nt)),
vec AS (SELECT x.rid, list(v.term_id ORDER BY v.term_id) AS indices, list(x.x ORDER BY v.term_id) AS weights
        FROM x JOIN vocab v USING (term) GROUP BY x.rid)
SELECT nt.doc_key, nt.labels[1] AS label, l.label_id, CAST((SELECT count(*) FROM dfs) AS INTEGER) AS size,
       COALESCE(vec.indices, CAST([] AS INTEGER[])) AS indices, COALESCE(vec.weights, CAST([] AS DOUBLE[])) AS weights
FROM nt JOIN labs l ON l.label = nt.labels[1] LEFT JOIN vec USING (rid)"""

DICTIONARY_DECODE_SQL = f"""WITH {TERM_DOCS},
labs AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
         FROM (SELECT DISTINCT unnest(labels) AS label FROM nt))
SELECT DISTINCT l.label_id, l.label FROM nt JOIN labs l ON l.label = nt.labels[1]"""

_DOCS = """
docs AS (SELECT row_number() OVER () AS rid, doc_id, CASE WHEN lang IS NULL THEN CAST([] AS VARCHAR[])
                ELSE [lang] END AS labels, text FROM documents),"""

LANGUAGE_ID_HOLDOUT_SQL = f"""WITH {_DOCS}
{analysed('docs', 'text', 'd').strip()},
dt AS (SELECT d.rid, CAST(d.doc_id AS VARCHAR) AS doc_id, d.doc_id AS id, d.labels, t.terms
       FROM docs d JOIN d_terms t USING (rid)),
{_SMOOTHING_ONE},
train AS (SELECT rid, doc_id, labels, terms FROM dt WHERE id % 5 <> 0),
test AS (SELECT rid, id, terms FROM dt WHERE id % 5 = 0),
{fit_ctes('train')},
{score_ctes('test')}
SELECT t.id AS doc_id, r.label, r.score FROM test t JOIN f_ranked r ON r.rid = t.rid AND r.position = 1"""

STREAM_DEDUP_QUERIES_SQL = """
SELECT DISTINCT ON (query_id) query_id, submitted_at, channel, text FROM query_texts"""

STREAM_LABEL_COUNTS_WINDOWED_SQL = f"""WITH {QUERIES},
firsts AS (SELECT DISTINCT ON (query_id) query_id, submitted_at FROM query_texts)
SELECT date_trunc('hour', f.submitted_at) AS window_start, r.label, count(*) AS n_requests
FROM firsts f JOIN ranked r ON r.query_id = f.query_id AND r.position = 1
GROUP BY 1, 2"""

TERM_DOCS_UPSERT_SQL = f"""WITH
all_docs AS (
  SELECT row_number() OVER () AS rid, CAST(newid AS VARCHAR) AS doc_id,
         list_filter(COALESCE(topics, CAST([] AS VARCHAR[])), lambda x: list_contains({ALLOWED}, x)) AS l,
         {_TRIM} AS body, article_ts
  FROM newswire_articles),
{analysed('all_docs', 'body', 'u').strip()},
versions AS (
  SELECT d.doc_id, list_filter(d.l, lambda x, i: list_position(d.l, x) = i) AS labels, t.terms, d.article_ts,
         row_number() OVER (PARTITION BY d.doc_id ORDER BY d.article_ts DESC NULLS LAST, d.body DESC,
                                   labels DESC, t.terms DESC) AS rn
  FROM all_docs d JOIN u_terms t USING (rid))
SELECT doc_id, labels, terms, article_ts FROM versions WHERE rn = 1"""
