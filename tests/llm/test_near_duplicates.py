import random

import numpy as np
import pytest

from tripflow.llm import graphs
from tripflow.llm.graphs import components
from tripflow.llm.near_duplicates import bucket_pairs, half_keys, marks, near_duplicates
from .conftest import prose


def brute_force(docs, n, percent):
    """Smallest id reachable over all pairs."""
    sets = {}
    for i, text in docs:
        words = text.lower().split()
        k = min(n, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if words else set()
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("n", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, n):
    rng, docs = random.Random(4), []
    for base in range(12):
        words = prose(base, rng.randint(40, 120)).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, len(words) // 12)):
                copy[rng.randrange(len(copy))] = prose(rng.randrange(10**6), 1)
            docs.append(" ".join(copy))
    docs = list(enumerate(docs, 100))
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), n=n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(docs, n, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(odd_docs, no_docs):
    got = near_duplicates(odd_docs, n=2).collect()
    assert len(got) == odd_docs.count() and near_duplicates(no_docs).count() == 0
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    assert by_id[5].component_id == by_id[4].component_id == 4 and not by_id[5].kept
    assert [by_id[i].n_shingles for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    assert all(by_id[i].component_id == i for i in (0, 1, 2, 3))
    assert all(r.kept and r.component_id is None for r in got if r.doc_id is None)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50, 150)] + [(1000, i) for i in range(1001, 1200)] + [(3, 3), (None, 4)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 50 for i in range(50, 151)} | {i: 1000 for i in range(1000, 1200)}


def test_known_groups_take_no_further_round(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graphs, "cut_lineage", lambda df, keep=graphs.cut_lineage: stored.append(keep(df)) or stored[-1])
    to_roots = [(i, i // 10 * 10) for i in range(100)]
    got = {r.node: r.root for r in components(spark.createDataFrame(to_roots, "u long, v long")).collect()}
    assert got == dict(to_roots) and len(stored) == 1


@pytest.mark.parametrize("texts, crowded", [(40_000, 4000), (3_000, 100)])
def test_copies_among_many_half_similar_texts_are_linked(spark, texts, crowded):
    frame = prose(5, 54).split()

    def half_similar(i):
        return frame[:27] + [f"{i}w{k}" for k in range(45)] + frame[27:]

    docs = [(i, " ".join(half_similar(i))) for i in range(texts)]
    for k in range(100):
        copy = half_similar(k)
        copy[10 + k % 50] = "other"
        copy[85] = "words"
        docs.append((texts + k, " ".join(copy)))
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(8), n=2, crowded=crowded)
    removed = {r.doc_id: r.component_id for r in got.where("NOT kept").collect()}
    assert removed == {texts + k: k for k in range(100)}


def test_texts_alike_but_not_linked_are_hardly_paired():
    rng, n = np.random.default_rng(8), 300
    whole = rng.integers(0, 2**63, 300, dtype=np.uint64)
    sets = []
    for _ in range(n):  # any two share about two thirds
        own = rng.integers(0, 2**63, 60, dtype=np.uint64)
        sets.append(np.sort(np.concatenate([rng.permutation(whole)[:240], own])))
    sets += [np.sort(np.append(s[:-20], s[:20] + np.uint64(1))) for s in sets[:5]]  # these five are linked to theirs
    sketches = np.stack([np.frombuffer(half_keys(s)[1], np.uint8) for s in sets])
    fine = np.stack([np.frombuffer(marks(s), np.uint8) for s in sets])
    pairs = bucket_pairs(sketches, fine, np.array([len(s) for s in sets]), np.arange(len(sets)), 0.8)
    assert {(i, n + i) for i in range(5)} <= set(pairs) and len(pairs) < n
    assert not bucket_pairs(sketches, fine, np.array([len(s) for s in sets]), np.zeros(len(sets), int), 0.8)
