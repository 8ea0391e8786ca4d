"""Ranked search against scores of every document, worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from revlens.llm import ranked_search
from revlens.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def rank_all(docs, queries, k):
    counted = [(d, Counter(terms_of(t))) for d, t, *_ in docs]
    counted = [(d, c) for d, c in counted if c]
    n, words = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in queries:
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms_of(text)) if t in c)
            scores += [(-score, doc_id)] if score else []
        found += [(item, place, doc_id, -score) for place, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def searched(spark, folder, docs, queries, k=50, **options):
    build_index(spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(3), folder, **options)
    return sorted(map(tuple, search(spark, folder, spark.createDataFrame(queries, "item_id int, text string"), k).collect()))


@pytest.mark.parametrize("shard_docs, queries_at_once", [(65_536, 10_000), (150, 9)])
def test_equals_scores_of_every_document(spark, tmp_path, monkeypatch, shard_docs, queries_at_once):
    monkeypatch.setattr(ranked_search, "QUERIES", queries_at_once)
    random.seed(5)
    words = [f"w{i}" if i % 3 else f"é漢{i}" for i in range(400)]
    common = [1 / (i + 1) for i in range(400)]
    docs = [(i, " ".join(random.choices(words, common, k=random.choice([3, 20, 80, 500]))), None) for i in range(1500)]
    docs += [(5000 - i, docs[7][1], "copy") for i in range(700)]  # a third of all texts are the same
    queries = [(i, " ".join(random.choices(words, common, k=random.choice([1, 4, 40])))) for i in range(40)] + [(90, docs[7][1])]
    for k in (1, 50):
        folder = str(tmp_path / f"index-{k}")
        assert searched(spark, folder, docs, queries, k, shard_docs=shard_docs) == rank_all(docs, queries, k)


def test_odd_rows(spark, tmp_path):
    docs = [(3, "A-b_c a b", "x"), (1, None, None), (2, "", None), (4, "... \n\t!", None), (6, "İstanbul ÀB àb", None),
            (7, "b " * 70_000 + "rare", None), (8, "b", None), (8, "b", None), (-1, "same text", None), (-2, "same text", None)]
    queries = [(1, "B"), (2, None), (3, ""), (4, "?!"), (5, "RARE İSTANBUL àb Àb"), (6, "text same same"), (7, "nowhere")]
    assert searched(spark, str(tmp_path / "odd"), docs, queries) == rank_all(docs, queries, 50)
    assert searched(spark, str(tmp_path / "no-docs"), docs[:0], queries) == []
    assert searched(spark, str(tmp_path / "no-queries"), docs, queries[:0]) == []
