import hashlib
import re
from collections import defaultdict

import duckdb
from tripflow.llm import jobs
from tripflow.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates, file_chains
from .conftest import prose


def test_equals_sql(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    assert sorted(map(tuple, jobs.exact_duplicates_job(spark, tables).collect())) == sorted(duck.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_odd_rows_equal_a_plain_count(spark, odd_docs, no_docs):
    got = exact_duplicates(odd_docs).collect()
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((i is None, -len(t or ""), i))
    expected = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[1], m[0], m[2] or 0))[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(members), i == keep, digest) for _, _, i in members]
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, expected))
    assert exact_duplicates(no_docs).count() == 0


def test_full_buckets_split_and_keep_every_chain(spark, tmp_path):
    chains = spark.range(20_000).selectExpr("xxhash64(id) AS key", "id")
    filed = file_chains(chains, str(tmp_path / "index"), bucket_chains=160)
    sizes = filed.groupBy("depth", "bucket").agg({"*": "count", "key": "min"}).collect()
    assert max(r["count(1)"] for r in sizes) <= 160 and len({r.depth for r in sizes}) > 1
    assert filed.select("id").distinct().count() == filed.count() == 20_000


def test_hot_text_among_many(spark):
    """A third of all rows share one text."""
    docs = spark.range(3000).selectExpr("id AS doc_id", f"if(id % 3 = 0, concat('{prose(1, 30)}', repeat(' ', int(id % 5))), string(id)) AS text")
    got = {r.doc_id: r for r in exact_duplicates(docs, bucket_chains=100).collect()}
    assert all(got[i].keep_id == 9 and got[i].group_size == 1000 for i in range(0, 3000, 3))
    assert all(got[i].kept and got[i].group_size == 1 for i in range(3000) if i % 3)
