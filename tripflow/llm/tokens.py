"""Token counts and token ids of whole texts.

Counting encodes each distinct space-separated word of a batch once: the
vocabulary's splitter never joins characters over white space, so the counts of
the words add up to the count of the text, however long it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import frames

#: Bytes of text encoded together; batches are cut by bytes, not rows.
BATCH_BYTES = 16 << 20
#: Distinct words a task remembers between batches.
REMEMBERED_WORDS = 400_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """A ``tokenizers`` vocabulary; one thread, as Spark runs a task on each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(texts: pa.Array, tokenizer, known: dict[str, int]) -> np.ndarray:
    """Tokens of each text; ``known`` holds the counts of words seen before."""
    texts = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()), r"[\t\n\r]", " ")
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    new = [w for w in distinct if w not in known]
    if len(known) + len(new) > REMEMBERED_WORDS:
        known.clear()
        new = distinct
    for start in range(0, len(new), 20_000):
        part = new[start:start + 20_000]
        known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    counts = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
    sums = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    return sums[ends[1:]] - sums[ends[:-1]]


def token_counts(docs: DataFrame, vocabulary: str = "word_bpe_49k.json", id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every text.

    Returns the id column, ``n_bytes`` (UTF-8), ``n_tokens`` (no tokens added at
    the ends) and ``over_limit`` (more than ``limit`` tokens), one row for each
    input row; a null text counts as empty. The vocabulary must split at white
    space and drop it. Other columns are not read.
    """
    frames.prepare(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(tokenizer_path(vocabulary, tokenizer_dir)), {}
        for batch in batches:
            for part in frames.slices_by_bytes(batch, "text", BATCH_BYTES):
                n_bytes = pc.binary_length(part.column("text")).fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), n_bytes, pa.array(count_tokens(part.column("text"), tokenizer, known))],
                                                 names=["id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
