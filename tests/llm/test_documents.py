"""Text operators against brute force on small invented rows, odd ones included."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.llm import byte_pairs, languages, licenses, packing, quality, similar_sets, substrings, toxicity

SCHEMA = "doc_id long, text string, n_words string"


def invented(count=60, seed=3):
    """Texts of made-up words with copies, near copies and shared passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    passage = rng.choices(words, k=30)
    rows = []
    for k in range(count):
        text = rng.choices(words, k=rng.choice([3, 14, 60, 200]))
        if k % 5 == 1:
            text = rows[-1].split()
        if k % 5 == 2:
            text = rows[-2].split()
            text[rng.randrange(len(text))] = "changed"
        if k % 7 == 3:
            text = text[:5] + passage + text[5:]
        rows.append(" ".join(text))
    return [*rows, None, "", " \n ", "one", "Again  again\tagain " * 40, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(invented())], SCHEMA).repartition(3)


def test_repeated_windows_are_removed(docs):
    texts = invented()
    words = [(t or "").split() for t in texts]
    first = {}
    for k, w in enumerate(words):
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), k)
    found = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for k, w in enumerate(words):
        gone = {i + j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < k for j in range(13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[k].text or "", found[k].n_words, found[k].n_removed) == (kept, len(w), len(gone))


@pytest.mark.parametrize("large", [0, 3])
def test_large_buckets_find_the_same_windows(docs, large):
    def found(**more):
        return {r.doc_id: sorted(set(r.places)) for r in substrings.repeated_windows(docs, **more).collect()}

    assert found(large=large) == found()


def test_repeats_keep_columns_of_any_name(spark):
    text = "word " * 5 + "one two three four five six seven eight nine ten"
    table = spark.createDataFrame([(1, text, 7, 8, 9), (2, text, 7, 8, None)], "doc_id int, text string, _places int, kept int, row int")
    rows = substrings.remove_repeats(table).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, text, 7, 8, 9, 15, 0), (2, "", 7, 8, None, 15, 15)]
    assert substrings.remove_repeats(table.limit(0)).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_jaccard_components(docs, words, percent):
    sets = [similar_sets.shingle_set(t or "", words) for t in invented()]
    label = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    label[a] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.jaccard_components(docs, words, percent).collect()}
    assert found == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_copies_with_different_edits_are_not_all_compared(spark, monkeypatch):
    """Invented copies of one text: each has other edits, so few of them link."""
    rng, compared = random.Random(5), []
    base = [f"w{k}" for k in range(150)]
    texts = [" ".join(f"e{k}x{i}" if i in edited else w for i, w in enumerate(base))
             for k in range(120) for edited in [set(rng.sample(range(150), rng.choice([1, 4, 5, 6])))]]
    verified = similar_sets._verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(similar_sets, "_verified", counted)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_sets.jaccard_components(table, 3, 90).collect()}
    sets, label = [similar_sets.shingle_set(t, 3) for t in texts], list(range(len(texts)))
    for _ in range(8):
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= 90 * len(one | other):
                    label[a] = min(label[a], label[b])
    assert found == dict(enumerate(label))
    assert sum(compared) < 5 * len(texts)


def test_packing_is_gapless_and_complete(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(packing.token_pieces(docs, path, length=64, ids=True), capacity=64, group=50).toPandas()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    for k, own in pieces.sort_values("piece").groupby("doc_id"):
        expected = [*tokenizer.encode(invented()[k] or "", add_special_tokens=False).ids, 1]
        assert np.concatenate(own.ids.tolist()).tolist() == expected
        assert own.length.iloc[:-1].eq(64).all()
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == (held.length.cumsum() - held.length).tolist()
        assert held.length.sum() <= 64


def test_a_filter_on_what_is_left_reads_texts_once(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "x a b c d"), (3, "a b c d")], "doc_id long, text string")
    left = substrings.remove_repeats(docs, window=3).where("n_removed < n_words")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "a b c d"), (2, "x")]


def test_packing_remembers_only_words_that_come_again():
    encoder = packing.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["few bugs few", " ".join(f"word{k}" for k in range(2000)), "bugs, few", None]
    first = list(encoder.encode(texts))
    assert sorted(encoder.places) == ["few"]
    assert list(encoder.encode(texts)) == first
    assert [len(np.frombuffer(ids, "<u4")) for ids in first] == [
        len(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_packing_compares_latin_words_without_case_in_any_text():
    encoder = packing.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Bugs bugs 🙂", " \x85Ébc\x1cd\u3000E\u0301 (Éb!)  don't " + "x" * 200, ""]
    found = list(encoder.encode(texts))
    assert sorted(encoder.places) == ["", "bugs"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_best_fit_takes_the_tightest_bin_and_closes_the_fullest():
    assert packing.best_fit(np.array([6, 7, 3, 4]), 10, 8)[0].tolist() == [0, 1, 1, 0]
    assert packing.best_fit(np.array([6, 7, 3, 4]), 10, 1)[0].tolist() == [0, 1, 0, 2]


def test_byte_pairs_match_tiktoken():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ours = byte_pairs.TextEncoder(path)
    theirs = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ours.encoder.ranks, special_tokens={})
    rng = random.Random(2)
    odd = ["".join(rng.choices("ab  \n\t'sé12!\x1c　🙂the ing", k=rng.randint(0, 40))) for _ in range(2000)]
    texts = [*odd, *invented(), "a" * 2000, " ".join(odd) * 30, "", "b" * 300 + " " + "c" * 300]
    assert max(len(t or "") for t in texts) > byte_pairs.LONG
    for text, found in zip(texts, ours.digests(texts), strict=True):
        ids = theirs.encode_ordinary(text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), (text or "").encode())]
        assert found == (len(ids), *digests)


def test_prefix_table_survives_appends():
    encoder = byte_pairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    table = encoder.extend(b"unbelieva", [])
    assert encoder.extend(b"unbelievable", table[:]) == encoder.extend(b"unbelievable", [])


def test_license_notices(spark):
    rows = [(1, "words before. Released under the MIT License. and after"), (2, None), (3, ""), (4, "the license of the river"),
            (5, "w " * 500 + licenses.TEMPLATES["GPL-3.0"]), (5, licenses.TEMPLATES["GPL-3.0"])]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (5, "GPL-3.0")]
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_license_headers_and_full_texts(spark):
    known = licenses.known_templates()
    longest = {name: max((text for k, text in known if k == name), key=len) for name, _ in known}
    header = next(text for name, text in known if name == "GPL-2.0" and text.startswith("This program"))
    before = "some words of prose " * 50
    rows = [(k, f"{before}{text} {before}") for k, text in enumerate(longest.values())]
    rows += [(100, f"{before}{header}"), (101, longest["BSD-2-Clause"] + longest["BSD-3-Clause"]),
             (102, longest["BSD-3-Clause"] + longest["BSD-2-Clause"]), (103, longest["MIT"][:400])]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {k: {r.license for r in found if r.doc_id == k} for k, _ in rows}
    assert {name: got[k] for k, name in enumerate(longest)} == {name: {name} for name in longest}
    assert all(200 <= r.place < 230 for r in found if r.doc_id < 100)
    assert (got[100], got[103]) == ({"GPL-2.0"}, set())
    assert got[101] == got[102] == {"BSD-2-Clause", "BSD-3-Clause"}


def test_classifiers_on_unseen_documents(spark, data_root):
    data = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        rows = module.score_documents(spark, data).join(labels, "doc_id").where("held_out")
        right = rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
        assert right > 0.9
    rows = languages.identify_documents(spark, data).join(spark.read.parquet(f"{data}/documents.parquet"), "doc_id")
    assert rows.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_toxicity_compares_all_words(spark):
    """Copies of toxic examples are toxic, also where no single word tells; the
    nearest examples equal those of a full comparison.  All texts are made up."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    rows = [(k, " ".join(rng.choices(words[:40], k=30) + rng.sample(words, 30)), int(k % 3 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    known = set(index.example.tolist())
    dense = np.zeros((len(index.total), len(index.words)))
    dense[index.entries, np.repeat(np.arange(len(index.words)), np.diff(index.start))] = index.postings
    counted = [toxicity.word_counts(text) for _, text, _ in rows]
    vectors = [index.vector(*found) for found in counted]
    scores = {0: [], 1: []}
    assert (index.common >= 0).any()
    for (doc, _, label), (terms, weights), found, (share, _) in zip(
            rows, vectors, index.similarities(vectors), index.votes(counted), strict=True):
        entries, sims = index.nearest(found)
        assert np.allclose(sims, np.sort(dense[:, terms] @ weights)[::-1][:15], atol=2e-5)
        if doc in known:
            assert index.example[entries[0]] == doc
            scores[label].append(share)
    assert min(scores[1]) > max(scores[0])


def plain_kneser_ney(texts, discount=0.75):
    """Probability of a letter after up to three others, by the textbook formula."""
    levels = {4: Counter(gram for text in texts for gram in letter_runs(text))}
    for n in (3, 2, 1):
        levels[n] = Counter(gram[1:] for gram in levels[n + 1])

    def probability(gram):
        if not gram:
            return 2.0**-16
        after = [k for other, k in levels[len(gram)].items() if other[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        own = max(levels[len(gram)][gram] - discount, 0)
        return (own + discount * len(after) * probability(gram[1:])) / sum(after)
    return probability


def letter_runs(text):
    """Four characters up to each letter and each word end."""
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    padded = "   " + " ".join(words) + " "
    return [padded[k - 3:k + 1] for k in range(3, len(padded))] if words else []


def test_language_models_equal_plain_kneser_ney(spark):
    """Letters far apart in Unicode stay apart, also outside the basic plane."""
    texts = {"aa": ["the cat sat on the mat", "that hat"], "bb": ["b\u8056 \u8056b b", "\u8056\u8056 bb"], "cc": ["\uac00\uac01 \u4e00"]}
    rows = [(text, lang) for lang, own in texts.items() for text in own for _ in range(3)]
    models = languages.fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    assert models.names == ["aa", "bb", "cc"]
    wanted = ["the bat", "b\u8056", "\uac01", "Zebra, THE cat!"]
    for row, text in zip(models.entropies(wanted), wanted, strict=True):
        for found, own in zip(row, texts.values(), strict=True):
            p = plain_kneser_ney(own * 3)
            assert found == pytest.approx(np.mean([-np.log(p(gram)) for gram in letter_runs(text)]), rel=1e-5)
    assert np.isnan(models.entropies(["12 !", ""])).all()
    assert languages.symbols("a\U00020000\U0001F600").tolist() == [ord("a"), 0xD840, 0xDC00, 0]


def test_classifiers_without_examples_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert docs.select(quality.quality_score(quality.fit_quality(docs, labels), F.col("text")).alias("s")).where("s between 0 and 1").count() == 3
    assert docs.select(toxicity.toxicity(toxicity.fit_toxicity(docs, labels), F.col("text"))["score"].alias("s")).where("s between 0 and 1").count() == 3
    models = languages.fit_languages(docs.where("doc_id = 3"))
    assert {r.l.lang for r in docs.select(languages.language(models, F.col("text")).alias("l")).collect()} == {"und"}
