import pytest
from pyspark.sql import functions as F

from topiclab.functions.porter import stem
from topiclab.functions.text import analyze, normalized_tokens, word_count

# Worked examples from Porter's paper, plus the author's later bli/logi rules.
PAPER = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "hesitanci": "hesit", "digitizer": "digit",
    "conformabli": "conform", "radicalli": "radic", "differentli": "differ", "vileli": "vile",
    "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic", "operator": "oper",
    "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous",
    "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic",
    "formative": "form", "formalize": "formal", "electriciti": "electr", "electrical": "electr",
    "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow",
    "inference": "infer", "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust",
    "defensible": "defens", "irritant": "irrit", "replacement": "replac", "adjustment": "adjust",
    "dependent": "depend", "adoption": "adopt", "homologou": "homolog", "communism": "commun",
    "activate": "activ", "angulariti": "angular", "homologous": "homolog", "effective": "effect",
    "bowdlerize": "bowdler", "probate": "probat", "rate": "rate", "cease": "ceas",
    "controll": "control", "roll": "roll", "archaeology": "archaeolog", "ies": "i", "at": "at",
}


@pytest.mark.parametrize("word,expected", sorted(PAPER.items()))
def test_porter_examples(word, expected):
    assert stem(word) == expected


TOKEN_CASES = [
    ("The farmer's crops are growing", ["farmer", "crop", "grow"]),
    ("non-verbal communication", ["non", "verbal", "commun"]),
    ("caresses ponies relational", ["caress", "poni", "relat"]),
    ("U.S. B2B 3.14 1,000 example.com", []),
    ("Wheat wheat", ["wheat", "wheat"]),
    ("it its", ["it"]),
    ("", []),
    (None, []),
    ("___ a_b FARMER’S Über's naïve", ["a_b", "farmer", "über", "naïv"]),
]


def test_analyzer_fixture(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(TOKEN_CASES)], "i int, body string")
    got = {r.i: r.terms for r in df.select("i", analyze("body").alias("terms")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


def test_long_tokens_dropped(spark):
    body = "x" * 256 + " keep " + "y" * 255
    df = spark.createDataFrame([(body,)], "body string")
    toks = df.select(normalized_tokens("body").alias("t")).first().t
    assert toks == ["keep", "y" * 255]


WORD_COUNTS = [("", 1), (" ", 0), ("a", 1), (" a", 2), ("a ", 1), ("a b ", 2), ("a b", 1), ("\ta\n\nb", 3)]


def test_word_counts(spark):
    df = spark.createDataFrame(WORD_COUNTS, "body string, n int")
    for r in df.select("n", word_count("body").alias("w")).collect():
        assert r.w == r.n


def test_stem_udf_matches_python(spark, small_dir):
    # Every distinct token of the small corpus: the Arrow UDF must agree with
    # the plain function it wraps.
    from topiclab.functions.text import stem_tokens
    docs = spark.read.parquet(f"{small_dir}/newswire_articles.parquet")
    toks = docs.select(F.explode(normalized_tokens("body")).alias("t")).distinct()
    rows = toks.select("t", F.get(stem_tokens(F.array("t")), 0).alias("s")).collect()
    assert rows
    assert all(r.s == stem(r.t) for r in rows)
