import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripflow.llm import packing, tokens

TEXT = st.text(st.sampled_from("ab éÑ'sll12.,<|endoftext|>\n\t  　漢字"), max_size=60)
BYTES, WORDS = (Tokenizer.from_file(tokens.tokenizer_path(f)) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def ids(text):
    return BYTES.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT, min_size=1, max_size=4))
def test_counts_and_ids_equal_the_library(texts):
    expected = [len(WORDS.encode(t, add_special_tokens=False)) for t in texts]
    assert tokens.count_tokens(pa.array(texts), WORDS, {}).tolist() == expected
    encoder = packing.load_encoder(tokens.tokenizer_path("byte_bpe_50k.json"))
    assert [packing.encode(encoder, t).tolist() for t in texts] == [ids(t) for t in texts]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_best_fit_fills_sequences_without_gaps_and_above_the_bound(lengths):
    lengths = np.array(lengths)
    where, offset, fill = packing.best_fit_decreasing(lengths, 30)
    assert fill.max() <= 30 and fill.sum() == lengths.sum()
    for b in range(len(fill)):
        own = sorted(zip(offset[where == b], lengths[where == b]))
        assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist()
    assert -(-lengths.sum() // 30) <= packing.lower_bound(lengths, 30) <= len(fill)


def test_very_long_white_space_gives_the_ids_of_the_library():
    encoder = packing.load_encoder(tokens.tokenizer_path("byte_bpe_50k.json"))
    for text in ("a" + " " * 20_000 + "b", "a" + " \n" * 9_000 + "b  c", "\t" * 15_000, "x " + " " * 12_000 + "<|endoftext|>" + " " * 11_000 + "\ny", "\u3000" * 11_000 + ".\x1c"):
        assert packing.encode(encoder, text).tolist() == ids(text)
    assert len(packing.encode(encoder, "a" + " " * 2_000_000 + "b")) > 2


def test_bound_beats_total_length():
    assert packing.lower_bound(np.full(9, 16), 30) == 9  # no two of these fit together


def test_packed_documents_round_trip(odd_docs, no_docs):
    got = packing.pack(odd_docs, capacity=64, group_rows=500).toPandas()
    assert packing.pack(no_docs).count() == 0
    fill = got.groupby("sequence_id").length.sum()
    assert fill.max() <= 64 and len(fill) <= 1.02 * got.length.sum() / 64 + 1
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    for row in odd_docs.where("doc_id IN (0, 1, 3, 5, 8)").collect():
        all_ids = np.array([*ids(row.text or ""), 0], "<u4")
        own = got[got.doc_id == row.doc_id].sort_values("piece")
        assert own.length.sum() == len(all_ids) and (own.length[1:] == 64).all()
        assert [zlib.crc32(all_ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()


def test_token_counts_of_odd_rows(odd_docs, no_docs):
    got = tokens.token_counts(odd_docs).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(WORDS.encode(r.text or "", add_special_tokens=False))) for r in odd_docs.collect()]
    assert sorted(map(str, ((r.doc_id, r.n_bytes, r.n_tokens) for r in got))) == sorted(map(str, expected))
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got) and tokens.token_counts(no_docs).count() == 0
