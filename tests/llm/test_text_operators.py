"""Codec, models, filters and mixing against a library, brute force, sums to one or held-out rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from stridelake.llm.backoff_lm import good_turing, score_texts
from stridelake.llm.jobs import default_model_file
from stridelake.llm.language import fit_languages, identify_languages
from stridelake.llm.mixing import mix_sources, mixed_documents, source_targets
from stridelake.llm.piece_codec import PieceTable
from stridelake.llm.toxicity import Restorer, fit_toxicity, score_toxicity
from stridelake.llm.url_rules import judge_urls


def test_pieces_equal_the_library():
    assert os.path.exists(default_model_file())
    model, table = sentencepiece.SentencePieceProcessor(model_file=default_model_file()), PieceTable(default_model_file())
    random.seed(1)
    letters = "ab  he\nét1▁日ñ.,-= "
    texts = ["", " ", "   a", "aaaaaaaaaaaaa", "日本語テキスト🎉", "\x00a</s><s>", " " * 40 + "x", "the" * 200]
    texts += ["".join(random.choices(letters, k=random.randint(1, 60))) for _ in range(500)]
    encoded = table.encode(pa.array([None, *texts]))
    assert encoded.to_pylist() == [[], *model.encode(texts)]
    assert table.decode(encoded).to_pylist() == ["", *model.decode(model.encode(texts))]


def test_url_rules_prefer_the_longest(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/xy", "allow")], "host string, path string, verdict string")
    urls = ["http://a.B.org/xz?q", "http://b.org/xyz", "https://b.org", "http://bb.org/x", "b.org/x", None, "ftp://net/x#/y", "http://b.org/xz", "http://b.org/xz"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {
        0: ("a.b.org", "/xz", "b.org/x", "block"), 1: ("b.org", "/xyz", "b.org/xy", "allow"), 2: ("b.org", "", None, "allow"),
        3: ("bb.org", "/x", "org/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("net", "/x", None, "allow"),
        7: ("b.org", "/xz", "b.org/x", "block"), 8: ("b.org", "/xz", "b.org/x", "block"),
    }


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 200), (None, 5), ("d", 0)], "source string, size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1 and 2; b, d and the null source are full at 30, 0 and 15.
    assert found == {"a": 67.5, "b": 30.0, "c": 202.5, "d": 0.0, None: 15.0}


def test_mix_is_repeatable_and_near_its_targets(spark):
    docs = spark.createDataFrame([(i, "a b c d", f"s{i % 3}") for i in range(3000)] + [(None, None, None)], "doc_id long, text string, source string")
    first = mix_sources(docs).select("doc_id", "source", "_copies", "_target").collect()
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(docs).select("doc_id", "source", "_copies", "_target").collect()))
    taken = Counter()
    for row in first:
        taken[row.source] += 4 * row._copies
    assert all(abs(taken[r.source] - r._target) < 0.1 * r._target for r in first if r.source)
    assert mixed_documents(docs).columns == docs.columns


def test_documents_without_id_draw_apart(spark):
    rows = [(None, "a b", "x", i, "own") for i in range(1000)] + [(i, "a b c d", "y", i, "own") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _size long, _copy string")
    mixed = mixed_documents(docs)
    found = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.max("_size").alias("most"), F.min("_copy").alias("own")).collect()}
    # Sizes are 2,000 and 4,000 words; the targets by weights 1 and 2 are the same.
    assert mixed.columns == docs.columns and {(r.most, r.own) for r in found.values()} == {(999, "own")}
    assert all(abs(r.n - 1000) < 100 for r in found.values())
    halved = mix_sources(docs, weights=(1, 5)).where("source = 'x'").agg(F.sum("_copies")).first()[0]
    assert 400 < halved < 600


def test_toxicity_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1), (8, 0), (9, 0), (10, 0)], "doc_id long, toxic int")
    for table in (docs, docs.limit(0)):
        assert [round(r.score, 6) for r in score_toxicity(docs, fit_toxicity(table, labels)).collect()] == [0.25, 0.25]


def test_scores_equal_a_recursive_model_that_sums_to_one(spark):
    random.seed(2)
    words = "abcdefgh"
    train = [" ".join(random.choices(words, weights=range(1, 9), k=12)) for _ in range(40)]
    probes = ["h a unseen", "unseen unseen b", "H  h\th", ""]
    rows = [(i, t, True) for i, t in enumerate(train)] + [(1000 + i, t, False) for i, t in enumerate(probes)] + [(2000, None, None)]
    scores = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, trains boolean")).collect()}

    counts, pairs = Counter(), Counter()
    for text in train:
        tokens = [None, *text.split(), None]
        counts.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:]))
    total = sum(counts.values())
    of = [good_turing(total, len(c), np.array([sum(n == r for n in c.values()) for r in range(7)], float)) for c in (counts, pairs)]

    def word(w):
        return float(of[0].of(np.array([counts[w]]))[0]) / total if counts[w] else of[0].free

    def after(v, w):
        if pairs[v, w]:
            return float(of[1].of(np.array([pairs[v, w]]))[0]) / counts[v]
        seen = [x for x in counts if pairs[v, x]]
        return word(w) * (1 - sum(after(v, x) for x in seen)) / (1 - sum(map(word, seen)))

    assert all(math.isclose(sum(after(v, w) for w in [*counts, "unseen"]), 1) for v in [*counts, "unseen"])
    for i, text, _ in rows:
        tokens = [None, *(text or "").lower().split(), None]
        assert math.isclose(scores[i].score, sum(math.log10(after(v, w)) for v, w in zip(tokens, tokens[1:])), rel_tol=1e-9)
        assert math.isclose(scores[i].base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[1:]))


def test_discounts_free_what_they_take():
    seen = np.array([0, 50, 20, 11, 7, 5, 4], float)
    found = good_turing(400, 110, seen)
    assert 0 < found.free < 1 and (np.diff(found.kept) > 0).all() and (found.kept[1:] < np.arange(1, 6)).all()


def test_languages_of_held_out_texts(spark):
    random.seed(4)
    kinds = {"xa": ["thon", "ing", "wh", "er"], "yb": ["lich", "ung", "sch", "ei"]}
    rows = [(i, " ".join("".join(random.choices(kinds[k], k=3)) for _ in range(9)), k) for i in range(120) for k in kinds]
    model = fit_languages(spark.createDataFrame(rows[:160] + [(0, None, "zz"), (0, "abc", None)], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "12 !?", None), (902, "", None)]
    found = identify_languages(spark.createDataFrame(rows[160:] + odd, "doc_id long, text string, lang string"), model).collect()
    assert [r.lang_pred for r in found] == [k for _, _, k in rows[160:]] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_with_few_different_texts_are_learned(spark):
    rows = [(f"{'abcdefgh'[i % 2 + 2 * k]}text {'xyzw'[k]}", f"l{k}") for k in range(4) for i in range(400)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=10)
    assert model.languages == ["l0", "l1", "l2", "l3"]


def test_disguised_insults_score_like_plain_ones(spark):
    """The insults and their disguises are made up for the test."""
    random.seed(6)
    plain = ["river", "stone", "window", "garden", "paper", "bridge", "yellow", "morning"]
    rows = [(i, " ".join(random.choices(plain, k=12)) + (" idiot moron" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert Restorer(model.totals).restore("1d10t") == "idiot"
    cases = {0: "you 1d10t", 1: "an i d i o t here", 2: "m0r0n", 3: "idiiiiiot!", 4: "river stone 2024", 5: None, 6: ""}
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(list(cases.items()), "doc_id long, text string"), model).collect()}
    assert all(found[i] >= 0.7 for i in range(4)) and all(found[i] < 0.7 for i in range(4, 7))


def test_insults_inside_runs_of_single_letters(spark):
    """The insults and their disguises are made up for the test."""
    random.seed(6)
    plain = ["river", "stone", "window", "garden", "paper", "bridge", "yellow", "morning", "a", "you", "are"]
    rows = [(i, " ".join(random.choices(plain, k=12)) + (f" {['idiot', 'git', 'moron'][i % 3]}" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    spaced = " ".join("you are a moron")
    cases = ["a i d i o t", "river g i t stone", spaced, " ".join("river stone window garden paper bridge yellow morning river stone idiot".replace(" ", "")), "1d" + "1" * 70 + "0t"]
    cases += [" ".join("river stone window garden".replace(" ", "")), "x 1 2 3 4"]
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string"), model).collect()}
    assert [found[i] >= 0.7 for i in range(7)] == [True] * 5 + [False] * 2, found
