"""Duplicate operators against brute force over small made-up texts and vectors."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from stridelake.llm.components import connected_components
from stridelake.llm.exact_dedup import exact_duplicates
from stridelake.llm.line_dedup import near_duplicate_lines
from stridelake.llm.jobs import default_model_file
from stridelake.llm.minhash_dedup import _set_links, near_duplicates
from stridelake.llm.piece_codec import PieceTable
from stridelake.llm.vector_dedup import linked_vectors


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a large group of edited copies, exact copies, short, blank, null and long ones."""
    random.seed(3)
    words = [f"w{i}" for i in range(400)]
    base = random.choices(words, k=90)
    rows = []
    for _ in range(60):
        copy = list(base)
        for at in random.sample(range(90), random.randint(0, 4)):
            copy[at] = random.choice(words)
        rows.append(" ".join(copy))
    rows += [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(40)]
    rows += [rows[0].upper(), rows[70], rows[70], "One two", "one  two\n", "É a", "é a", "", None, " \t\n", "x" * 50_000, "many words " * 9_000]
    return dict(enumerate(rows))


def test_near_duplicates_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "c") for i, t in texts.items()], "doc_id long, text string, component string")
    sets = {}
    for i, text in texts.items():
        found = re.findall("[^\x20\x09-\x0d]+", folded(text))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    expected = smallest_reachable(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0)
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(found[i].n_shingles == len(sets[i]) and found[i].kept == (expected[i] == i) for i in texts)


def test_exact_duplicates_keep_the_largest_id(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, code int")
    groups = {}
    for i, text in texts.items():
        groups.setdefault(folded(text), []).append(i)
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = groups[folded(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))
        assert row.text_sha256 == hashlib.sha256(folded(texts[row.doc_id]).encode()).hexdigest()


def test_duplicates_of_an_empty_table_and_of_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == exact_duplicates(empty).count() == near_duplicate_lines(empty).count() == 0
    nameless = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates(nameless).collect()) == [(0, True), (1, True), (1, True)]
    assert {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(nameless).collect()} == {(None, 1, 3), (1, 1, 3)}


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "x"]), "another text"
    docs = spark.createDataFrame([(1, text), (1, text), (2, near), (2, near), (2, other), (None, text), (None, "c"), (None, "c")], "doc_id long, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(map(tuple, exact.collect()), key=str) == sorted([(1, text), (2, near), (2, other), (None, "c")], key=str)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, text), (2, other), (None, "c")], key=str)


def test_similar_lines_form_one_component(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank at noon"
    other = "completely different words stand in this second line of the small text"
    docs = [(1, f"{line}\n\nab"), (2, f"{other}\n{line}"), (3, line.replace("noon", "dawn")), (4, "ab"), (5, None), (None, "lonely line"), (6, "long words " * 9_000)]
    rows = near_duplicate_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.line): (r.copies, r.component_doc_id, r.component_line, r.kept) for r in rows}
    assert found == {
        (1, 0): (2, 1, 0, True), (3, 0): (1, 1, 0, False), (2, 0): (1, 2, 0, True), (1, 2): (2, 1, 2, True), (None, 0): (1, None, 0, True),
        (6, 0): (1, 6, 0, True),
    }


def test_short_lines_at_the_threshold_are_linked(spark):
    """The lines are random letters made up for the test; each pair shares 12 of 16 shingles."""
    random.seed(10)
    pairs = [("".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=16)), "".join(random.sample("abcdefghijklmnopqrstuvwxyz", 4))) for _ in range(3000)]
    text = "\n".join(f"{line}{ends[:2]}\n{line}{ends[2:]}" for line, ends in pairs)
    rows = near_duplicate_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).where("NOT kept").collect()
    assert 0.995 * len(pairs) <= sum(r.line == r.component_line + 1 for r in rows) == len(rows)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    near = np.concatenate([c + rng.normal(size=(15, 24)) * 0.18 for c in centres])
    rows = [(i, int(i % 2), v.tolist()) for i, v in enumerate(near)]
    odd = [(900, None, rows[0][2]), (901, 0, None), (902, 0, [0.0] * 24), (903, 0, [float("nan")] * 24), (904, 0, [1.0, None]), (905, 0, [])]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (np.arange(len(near))[:, None] % 2 == np.arange(len(near)) % 2)
    np.fill_diagonal(links, False)
    expected = smallest_reachable(range(len(near)), lambda a, b: links[a, b])
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")).collect()}
    assert len(found) == len(rows) + len(odd)
    assert sum(r.n_links for r in found.values()) >= 0.97 * links.sum() > 100
    assert all(found[i].n_links <= links[i].sum() for i in expected)
    assert np.mean([found[i].component_id == c for i, c in expected.items()]) > 0.97
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))


def test_links_inside_a_large_dense_group(spark):
    rng = np.random.default_rng(8)
    dense = rng.normal(size=64) + rng.normal(size=(3000, 64)) * 0.22
    vectors = np.concatenate([dense, rng.normal(size=(5000, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.93).sum()) - len(unit)
    table = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<double>")
    assert 0.97 * links <= sum(r.n_links for r in linked_vectors(table).collect()) <= links


def test_equal_vectors_of_a_rare_length_are_linked(spark):
    rng = np.random.default_rng(9)
    rows = [(i, 0, rng.normal(size=8).tolist()) for i in range(300)] + [(1000 + i, 0, [1.0, 2.0, 3.0]) for i in range(3)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), pivots=20).where("vec_id >= 1000")
    assert [(r.n_links, r.component_id) for r in found.collect()] == [(2, 1000)] * 3


def test_vectors_that_share_an_id(spark):
    near, far = [1.0, 2.0, 3.0], [3.0, -1.0, 0.5]
    rows = [(1, 0, near), (1, 0, near), (1, 1, far), (1, 0, [1.0, 1.0]), (2, 0, near), (3, 1, far), (4, 0, [2.0, 2.0]), (5, 1, near)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 3, 1)] * 4 + [(2, 1, 1), (3, 1, 1), (4, 1, 1), (5, 0, 5)]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4), (60, 59)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 61)}


def test_a_few_texts_outside_a_large_group_are_compared_with_all_of_it():
    """Sets made up for the test: 0 to 9 in a chain of small steps, 20 close to 9 only, 30 close to none."""
    chain = {i: set(range(i, i + 40)) for i in range(10)}
    sets = chain | {20: set(range(14, 54)), 30: set(range(500, 540)), 31: set(range(501, 541))}
    asked = [20, 30, 31]
    rows = [(n, True, sorted(sets[n])) for n in asked] + [(n, False, sorted(s)) for n, s in sets.items()]
    group = pa.table({"node": [r[0] for r in rows], "outside": [r[1] for r in rows], "shingles": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})
    found = _set_links(group, 75).to_pylist()
    links = {(a, b) for a in asked for b in sets if a != b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert links == {(20, 9), (30, 31), (31, 30)}
    joined = smallest_reachable(sets, lambda a, b: any({a, b} == {r["a"], r["b"]} for r in found))
    assert joined == smallest_reachable(sets, lambda a, b: (a, b) in links or (b, a) in links)


def test_long_words_of_a_regular_pattern_are_told_apart(spark):
    """Two different words of 2,048 letters that sum up alike under many simple fingerprints."""
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    table, model = PieceTable(default_model_file()), sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    assert table.encode(pa.array([word, other])).to_pylist() == model.encode([word, other])
    docs = spark.createDataFrame([(1, word), (2, other), (3, word)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}
