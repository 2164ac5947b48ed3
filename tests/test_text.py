"""Text analysis expressions against plain-Python statements of the same rules."""

import itertools

import regex
from pyspark.sql import functions as F

from repolens.functions.text import STOP_WORDS, glob_to_like, ngrams, stem, tokens
from repolens.operators.search import deletion_keys, within_one_edit


def py_tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def py_stem(t):
    if len(t) < 3:
        return t
    if t.endswith("ies") and not t.endswith(("eies", "aies")):
        return t[:-3] + "y"
    if t.endswith("es") and not t.endswith(("aes", "ees", "oes")):
        return t[:-1]
    if t.endswith("s") and not t.endswith(("us", "ss")):
        return t[:-1]
    return t


def osa_within_one(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        if len(diff) == 1:
            return True
        return (len(diff) == 2 and diff[1] == diff[0] + 1 and a[diff[0]] == b[diff[1]]
                and a[diff[1]] == b[diff[0]])
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


# Invented texts with odd characters: NUL, tabs, CR LF, emoji, combining
# marks, ligatures and non-Latin scripts.
TEXTS = ["Few bugs, FEW bugs!", "a\u0000b\tc\r\nd", "café naïve école", "修复 错误 ошибка",
         "🐛fix ﬁx x2 3rd", "", "   ", "studies agrees goes caress gas bus is ties"]


def test_tokens_and_stems(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    rows = df.select("text", tokens("text").alias("toks")).collect()
    for r in rows:
        assert r["toks"] == py_tokens(r["text"])
    words = sorted({w for t in TEXTS for w in py_tokens(t)} | {"ies", "eies", "aies", "toes", "bees", "us"})
    got = spark.createDataFrame([(w,) for w in words], "w string").select("w", stem(F.col("w")).alias("s")).collect()
    for r in got:
        assert r["s"] == py_stem(r["w"]), r["w"]
    assert "few" not in STOP_WORDS


def test_ngrams(spark):
    vals = ["Ab", "abc", "x@Example.COM", "a b c d", "😀😀😀", None]
    rows = spark.createDataFrame([(v,) for v in vals], "v string").select("v", ngrams(F.col("v")).alias("g")).collect()
    for r in rows:
        v = (r["v"] or "").lower()
        expected = {v[i:i + k] for k in (3, 4) for i in range(len(v) - k + 1)}
        assert set(r["g"]) == expected


def test_one_edit_agrees_with_brute_force(spark):
    alphabet = "abc"
    words = ["".join(p) for n in range(1, 4) for p in itertools.product(alphabet, repeat=n)]
    pairs = [(a, b) for a in words for b in words]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {(r["a"], r["b"]): r["ok"] for r in df.select("a", "b", within_one_edit("a", "b").alias("ok")).collect()}
    for (a, b), ok in got.items():
        assert ok == osa_within_one(a, b), (a, b)
    keys = {r["a"]: set(r["k"]) for r in spark.createDataFrame([(w,) for w in words], "a string")
            .select("a", deletion_keys("a").alias("k")).collect()}
    for a, b in pairs:
        if osa_within_one(a, b):
            assert keys[a] & keys[b], (a, b)


def test_glob_to_like():
    assert glob_to_like("*.com") == "%.com"
    assert glob_to_like("a?_%") == "a_\\_\\%"
