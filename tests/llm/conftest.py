import random

import pytest

SCHEMA = "doc_id long, text string, id long, score string, root int, item int"


def prose(seed: int, words: int) -> str:
    """Made-up text of random words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(1, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long, equal and repeated rows, and columns with names that the jobs use inside."""
    texts = [None, "", " \n\t ", "one", prose(1, 300), prose(1, 300), prose(2, 60_000), "x" * 300_000, "😀 é́   ñ", "1" * 50_000 + "@" + "a" * 50_000]
    rows = [(i, t, 7, "s", 1, 2) for i, t in enumerate(texts)] + [(4, texts[4], 8, "t", 1, 2), (None, texts[4], 9, "u", None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
