import numpy as np
from pyspark.sql import functions as F

from tripflow.llm.decontamination import align, candidate_pairs, contaminated
from tripflow.llm.neighbours import nearest
from .conftest import prose


def align_by_cells(passage, item):
    """Smith-Waterman score, cell by cell."""
    before, best = [0.0] * (len(passage) + 1), 0.0
    for w in item:
        row = [0.0]
        for j, p in enumerate(passage, 1):
            row.append(max(0.0, before[j - 1] + (1 if p == w else -0.5), before[j] - 0.5, row[-1] - 0.5))
        before, best = row, max(best, *row)
    return best


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = (list(rng.choice(list("abcd"), rng.integers(1, 25))) for _ in range(2))
        score, start, end = align(a, b)
        assert score == align_by_cells(a, b)
        assert score == 0 or align_by_cells(a[start:end], b) == score


def test_leaks_are_found_and_others_left(spark, odd_docs, no_docs):
    items = [(k, prose(500 + k, 30)) for k in range(5)] + [(None, "a b c d e"), (9, None), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    edited = items[1][1].split()
    edited[7], edited[19] = "other", "words"
    docs = [(1, prose(1, 200)), (2, f"{prose(2, 90)} {items[0][1]}. {prose(3, 400)}"), (3, f"{prose(4, 300)} {' '.join(edited)}"), (4, items[2][1].upper())]
    got = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(2, 0), (3, 1), (4, 2)}
    assert contaminated(odd_docs, benchmark).count() == 0 and contaminated(no_docs, benchmark).count() == 0
    assert contaminated(odd_docs, benchmark.limit(0)).count() == 0


def test_an_edited_copy_of_a_long_item_is_found(spark):
    item = prose(700, 300).split()
    # made-up edits: a third of the words differ, only the first ten stay together
    edited = [w if i < 10 or i % 3 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, f"{prose(1, 400)} {' '.join(edited)} {prose(2, 400)}"), (2, prose(3, 900))], "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"), threshold=0.45).collect()
    assert [r.doc_id for r in got] == [1] and got[0].similarity >= 0.5


def test_common_leaks_with_one_shared_run_are_found(spark):
    item = prose(600, 15).split()
    # made-up edits that leave one run of four words
    edited = [w if i not in (3, 8, 12) else "other" for i, w in enumerate(item)]
    assert [i for i in range(12) if edited[i:i + 4] == item[i:i + 4]] == [4]
    docs = [(k, f"{prose(k, 100)} {' '.join(edited)} {prose(1000 + k, 100)}") for k in range(150)] + [(1000 + k, " ".join(edited)) for k in range(150)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    got = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id for r in got} == {d for d, _ in docs} and {r.similarity for r in got} == {10.5 / 15}


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 24)).astype(np.float32)
    x[100:400] = x[100]  # many equal vectors: the smaller ids win
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [1.0]), (5080, [None] * 24), (None, x[0].tolist())]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").withColumn("score", F.lit("s"))
    got = nearest(frame, F.col("vec_id") % 20 == 0, k=10).toPandas()
    full, found = x.astype(float), 0
    for q in range(0, 3000, 20):
        score = (full * full[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:10]
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, score[own.vec_id], rtol=0, atol=1e-9)
        found += len(set(best) & set(own.vec_id))
    assert found >= 0.9 * 1500 and got.query_id.max() < 3000
    assert got[(got.query_id == 120)].sort_values("rank").vec_id.tolist() == list(range(100, 110))
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_queries_in_small_clusters_find_k_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16)) * 5
    own = np.concatenate([np.repeat(np.arange(8), 240), np.repeat(np.arange(8, 20), 7)])
    x = centres[own] + rng.normal(size=(len(own), 16)) * 0.1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    counts = nearest(frame, F.lit(True), k=20).groupBy("query_id").count().toPandas()
    assert len(counts) == len(x) and (counts["count"] == 20).all()
    few = nearest(frame.where("vec_id < 15"), F.lit(True), k=20).groupBy("query_id").count().toPandas()
    assert len(few) == 15 and (few["count"] == 14).all()


def test_short_items_and_other_marks_are_found(spark):
    items = [(1, "zorvik plantel quombe"), (2, "Where does the Zulmar river end?"), (3, "ombrix")]
    docs = [(1, f"{prose(1, 200)} Zorvik, plantel quombe! {prose(2, 200)}"), (2, f"{prose(3, 50)} (where does the 'Zulmar' river... end) {prose(4, 50)}"),
            (3, f"{prose(5, 90)} zorvik plantel {prose(6, 90)}"), (4, "Ombrix."), (5, "zorvik")]
    got = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in got} == {(1, 1, 1.0), (2, 2, 1.0), (4, 3, 1.0)}


def test_a_phrase_that_all_share_pairs_only_what_may_match(spark):
    opening = "which of the following statements is true"
    items = [(k, f"{opening} {' '.join(f'i{k}w{j}' for j in range(12))}") for k in range(200)]
    # made-up edits: every third own word of the item is another
    docs = [(k, f"{prose(k, 30)} {opening} " + " ".join("other" if j % 3 == 2 else f"i{k}w{j}" for j in range(12))) for k in range(200)]
    docs += [(k, f"{prose(k, 30)} {opening} {prose(k + 5000, 30)}") for k in range(200, 1000)]
    docs, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    got, plain = ({(r.doc_id, r.item_id, r.similarity) for r in contaminated(docs, benchmark, crowded=n).collect()} for n in (100, 10**9))
    assert got == plain and {(d, i) for d, i, _ in got} == {(k, k) for k in range(200)}

    seeds = spark.createDataFrame([(k, [7], [1, 2, 3, 100 + k]) for k in range(300)], "item long, seeds array<long>, item_words array<long>")
    texts = spark.createDataFrame([(str(k), [7], [1, 2, 100 + k]) for k in range(300)], "copy string, seeds array<long>, passage array<long>")
    assert candidate_pairs(texts, seeds, 0.8, 100).count() == 300
