"""Documents with equal texts, white space aside, by an extendible-hash index.

Only DataFrame functions are used. The index lies in files of the shared folder:

* Every document becomes a small entry: its id, its length, a 64-bit key of its
  text without white space, and that text's SHA-256 digest.
* Entries with equal key and digest form a chain. Chains are filed in buckets by
  the leading bits of their key, so a bucket is a range of keys with one task as
  its owner. A bucket that holds too many chains is split by one more bit, which
  doubles the directory there; hot texts are one chain and never fill a bucket.
* Chains of two or more documents are confirmed on the texts, byte by byte. Only
  texts that may repeat are shuffled for that, each combined within its task first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import FILTER_BITS
from tripflow.session import new_work_dir

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Chains in a bucket before it is split.
BUCKET_CHAINS = 1_000_000
#: Key bits of a new directory: 64 buckets.
FIRST_DEPTH = 6
_PAGE_BITS = 1 << 15

EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS points,
                  regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body FROM documents),
k AS (SELECT *, first_value(doc_id) OVER (PARTITION BY body ORDER BY points DESC, doc_id) AS keep_id,
             count(*) OVER (PARTITION BY body) AS group_size FROM d)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256 FROM k
"""


def body(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def file_chains(chains: DataFrame, folder: str, bucket_chains: int = BUCKET_CHAINS) -> DataFrame:
    """Write ``chains`` (with a long ``key``) into bucket files and return them as read back.

    A bucket is named by its ``depth``, the number of leading key bits it goes
    by, and those bits. At most one bucket in ``bucket_chains`` chains can be too
    full, so the list of buckets to split stays small.
    """
    def bits(depth: Column) -> Column:
        return F.call_function("shiftrightunsigned", F.col("key"), (64 - depth).cast("int"))

    depth = max(FIRST_DEPTH, math.ceil(math.log2(max(1, chains.count()) / bucket_chains)))
    filed = chains.withColumn("depth", F.lit(depth)).withColumn("bucket", bits(F.col("depth")))
    while depth < 63:
        full = filed.groupBy("depth", "bucket").count().where(F.col("count") > bucket_chains).select("depth", "bucket", F.lit(1).alias("more")).collect()
        if not full:
            break
        split = F.broadcast(chains.sparkSession.createDataFrame(full, "depth int, bucket long, more int"))
        filed = (filed.join(split, ["depth", "bucket"], "left").withColumn("depth", F.col("depth") + F.coalesce("more", F.lit(0)))
                 .drop("more").withColumn("bucket", bits(F.col("depth"))))
        depth += 1
    filed.repartition("depth", "bucket").sortWithinPartitions("depth", "bucket", "key").write.partitionBy("depth", "bucket").parquet(folder)
    return chains.sparkSession.read.schema(filed.schema).parquet(folder)


def _may_hold(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be among ``keys``, by a bitmap of at most 4 MB."""
    spot = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    page, place = F.floor(spot / _PAGE_BITS).alias("page"), F.pmod(spot, F.lit(_PAGE_BITS))
    pages = keys.groupBy(page).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, F.pmod(place, F.lit(8)).cast("int")).bitwiseAND(F.lit(1))
    return rows.withColumn("page", page).join(F.broadcast(pages), "page").where(bit == 1).drop("page", "bits")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_chains: int = BUCKET_CHAINS) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Returns one row for each input row: the id column, ``keep_id`` (of the
    document with the longest original text, then the smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.
    Null, empty and blank texts are equal to each other. A row without an id is
    kept only where its whole group has none. Rows that repeat an id are all
    returned and counted. Other columns are not read.
    """
    folder = new_work_dir(docs.sparkSession, "exact-index")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = source.withColumn("body", body(F.col("text"))).withColumn("key", F.xxhash64("body"))
    keyed.select("id", F.char_length(F.coalesce("text", F.lit(""))).alias("points"), "key",
                 F.unhex(F.sha2("body", 256)).alias("digest")).write.parquet(f"{folder}/entries")
    entries = docs.sparkSession.read.parquet(f"{folder}/entries")

    best = F.min(F.struct((-F.col("points")).alias("points"), F.col("id").isNull().alias("no_id"), "id"))
    grouped = entries.groupBy("key", "digest").agg(F.count("*").alias("group_size"), best.alias("best"))
    chains = file_chains(grouped.select("key", "digest", "group_size", F.col("best.id").alias("keep_id")), f"{folder}/index", bucket_chains)
    repeated = chains.where("group_size > 1").select("key", "digest", "group_size", "keep_id")

    texts = (_may_hold(repeated, keyed.select("key", "body")).groupBy("key", "body").count()
             .select("key", F.unhex(F.sha2("body", 256)).alias("digest")))
    same = texts.groupBy("key", "digest").agg(F.count("*").alias("texts"))
    groups = repeated.join(same, ["key", "digest"]).select(
        "key", "digest", "keep_id",
        F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("two texts share a digest"))).alias("group_size"))
    groups.write.parquet(f"{folder}/groups")
    groups = docs.sparkSession.read.parquet(f"{folder}/groups")

    # fewer than 1000 groups can hold over a thousandth of all rows each
    large = F.col("group_size") * 1000 > entries.count()
    hot = F.broadcast(groups.where(large))
    found = entries.join(hot, ["key", "digest"]).unionByName(
        entries.join(hot, ["key", "digest"], "left_anti").join(groups.where(~large), ["key", "digest"], "left"), allowMissingColumns=True)
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
