"""Phrases and their scores against plain counts over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from stridelake.llm.collocations import collocations, summary


def expected(rows, threshold, listed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        names = {p: a for p, a in found.items() if len(p) > 1 and a >= threshold}
        ranked = []
        for phrase, a in names.items():
            inside = [b for q, b in names.items() if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in inside):
                continue
            cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:listed], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_phrases_match_plain_counts(spark):
    random.seed(11)
    words = ["a", "b", "Cc", "dd", "é", "F"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! ", " "]
    rows = []
    for _ in range(400):
        text = "".join(random.choice(words) + random.choice(marks) for _ in range(random.randint(0, 60)))
        rows.append((random.choice(["en", "en", "en", "fr", None]), text + random.choice(["", "new york city hall", "New  York City"])))
    rows += [("en", None), ("de", ""), ("xx", "one two"), ("en", "same words here " * 5_000)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "phrase long, lang string, text string").repartition(5)
    for threshold, listed in ((30, 2000), (5, 40)):
        found = [tuple(r) for r in collocations(table, threshold, listed).collect()]
        assert len(found) > 30
        assert sorted(found) == sorted(expected(rows, threshold, listed))
    assert collocations(table.where("false")).count() == 0


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    for threshold in (5, 30):
        chunks = [rng.zipf(1.3, 3_000).astype(np.uint32) % 5_000 for _ in range(20)]
        tallies = [np.unique(c, return_counts=True) for c in chunks]
        keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
        kept = summary(iter(tallies), 60_000, threshold)
        assert set(keys[counts >= threshold]) <= set(kept) and len(kept) <= 60_000 // threshold + 1
