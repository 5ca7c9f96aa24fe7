import re
from collections import defaultdict
from itertools import permutations

import numpy as np
from tripflow.llm.filter_interactions import filter_interactions, repeat_filter
from .conftest import prose


def brute_force(docs, labels):
    """Every document put through every order of the filters, one by one."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = {}
    for i, text, source in docs:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": i > first[t]}
        fails[i] = (source or "", {x for x in tests if tests[x]})
    out = {}
    for part in {p for p, _ in fails.values()}:
        shapley, own = defaultdict(int), {}
        for order in permutations("ABCDE"):
            left = {i for i, (p, _) in fails.items() if p == part}
            gone = set()
            for step, f in enumerate(order, 1):
                hit = {i for i in left if f in fails[i][1]}
                left -= hit
                shapley[f] += len(hit)
                own["".join(order), step] = (len(left), len(hit), sum(f in fails[i][1] for i in gone),
                                             sum(fails[i] == (part, {f}) for i in fails),
                                             sum(labels.get(i, (0, 0))[0] == 1 for i in hit), sum(labels.get(i, (0, 0))[1] == 1 for i in hit))
                gone |= hit
        out |= {(part, order, step): (*v, shapley[order[step - 1]]) for (order, step), v in own.items()}
    return out


def test_equals_every_order_applied(spark):
    texts = [None, "", "Aa " * 150, prose(1, 250), prose(1, 250), prose(2, 250) + " #", prose(3, 10), "a " * 400, "a " * 400, prose(4, 300).title(), prose(1, 250) + " "]
    docs = [(i, texts[i % len(texts)] if i % 3 else prose(i, 205), ["web", "books", None][i % 3]) for i in range(1, 90)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(1, 60)}
    got = filter_interactions(spark.createDataFrame(docs, "doc_id long, text string, source string"),
                              spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert rows == brute_force(docs, labels) and len(rows) == 3 * 600


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, None, 1), (4, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_interactions(odd_docs, labels, part_col="score").where("filter_order = 'EABCD' AND step = 1")
    assert sum(r.kept + r.removed for r in got.collect()) == odd_docs.count()
    assert sum(r.removed for r in got.collect()) == 2  # the empty text after the null one, and the second of two equal texts
    assert filter_interactions(no_docs, labels, part_col="score").count() == 0


def test_sketch_never_clears_a_repeat(spark):
    digests = np.random.default_rng(5).integers(-2**63, 2**63, 5000)
    df = spark.createDataFrame([(int(d),) for d in [*digests, *digests[:500]]], "digest long").repartition(7)
    bitmap, counters = repeat_filter(df)
    from tripflow.llm.filter_interactions import _may_repeat
    import pyarrow as pa
    unsure = _may_repeat(bitmap, counters, pa.array(digests))
    assert unsure[:500].all() and unsure[500:].mean() < 0.05
