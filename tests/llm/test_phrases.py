import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from tripflow.llm import phrases
from tripflow.llm.phrases import collocations, count_runs
from .conftest import prose


def brute_force(docs, top, longest=3, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return out


def made_up_docs(seed=3, n=200):
    rng = random.Random(seed)
    words = prose(seed, 40).split() + ["Été", "new", "york", "city"]
    ends = [" ", " ", "  ", "\t", ", ", ".\n", "! "]
    texts = ["".join(rng.choice(words) + rng.choice(ends) + ("New York City " if rng.random() < 0.05 else "") for _ in range(rng.randint(0, 120))) for _ in range(n)]
    return [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)]


def test_equals_plain_counts(spark):
    docs = made_up_docs() + [(1000, None, "en"), (1001, "", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5)
    for top in (2000, 7):
        assert sorted(map(tuple, collocations(df, top=top).collect())) == sorted(brute_force(docs, top))


def test_runs_go_on_over_chunks(monkeypatch):
    text = prose(9, 5000)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 1000)
    arcs = phrases.Arcs.union(list(count_runs(pa.array([text, text]), 3)))
    words = text.split()
    expected = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    assert sorted(arcs.weights.tolist()) == sorted(2 * n for n in expected.values())


def test_shuffled_lookups_give_the_same(spark, monkeypatch):
    df = spark.createDataFrame(made_up_docs(8), "doc_id long, text string, lang string")
    expected = sorted(map(tuple, collocations(df).collect()))
    monkeypatch.setattr(phrases, "BROADCAST_ARCS", 0)
    assert expected and sorted(map(tuple, collocations(df).collect())) == expected


def test_odd_rows(odd_docs, no_docs):
    assert collocations(no_docs, lang_col="score").count() == 0
    assert collocations(odd_docs, lang_col="score").where("a < 10").count() == 0
