"""Round-trip tests for Simple-8b encoding and token files, checked against a reference tokenizer."""

import os
import zlib
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelscore.llm import jobs, simple8b
from panelscore.llm.arrays import lengths_to_offsets
from panelscore.llm.token_files import (
    read_token_files,
    decode_token_slice,
    write_token_files,
)
from panelscore.llm.tokenizing import TextEncoder
from tests.llm.corpus import make_documents, random_text, read_sample_rows
from tests.support import to_multiset, sample_folder

INTEGERS = st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1))
BLOCKS = st.lists(
    st.lists(st.tuples(INTEGERS, st.sampled_from([1, 1, 1, 2, 70])), max_size=30)
)


def reference_token_ids(texts, filename=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, jobs.END_ID], "<u4") for encoding in encodings]


@settings(deadline=None, database=None)
@given(BLOCKS)
def test_simple8b_blocks_round_trip_together_and_individually(blocks):
    blocks = [
        [value for value, repeats in block for _ in range(repeats)] for block in blocks
    ]
    values = np.array([value for block in blocks for value in block], np.uint64)
    words, offsets = simple8b.encode(
        values, lengths_to_offsets([len(block) for block in blocks])
    )
    assert simple8b.decode(words)[0].tolist() == values.tolist()
    assert [
        simple8b.decode(words[a:b])[0].tolist() for a, b in pairwise(offsets)
    ] == blocks


@pytest.mark.parametrize(
    "values, selectors",
    [
        ([0, 1] * 30, [2]),
        ([1000, 1001] * 3, [10]),
        ([1, 2, 3, 49_407, 5], [13, 14]),
        ([7] * 500, [0]),
        ([2**64 - 1], [1, 15]),
    ],
)
def test_simple8b_packs_max_integers_per_word(values, selectors):
    words, _ = simple8b.encode(np.array(values, np.uint64), np.array([0, len(values)]))
    assert (words >> 60).tolist() == selectors


def test_token_stream_matches_reference_tokenizer_in_doc_order(spark):
    docs = sorted(read_sample_rows("documents"), key=lambda doc: doc["doc_id"])
    encoded = reference_token_ids(doc["text"] for doc in docs)
    starts = lengths_to_offsets([len(ids) for ids in encoded])
    assert to_multiset(
        jobs.token_stream(spark, sample_folder("sf0.01"))
    ) == to_multiset(
        (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded)
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip(spark, as_if_large, tmp_path, name):
    edge_text = "it's  ΟΔΟΣ \u0301e\u0301 a\xa0b\x1cc\x85d\x0be\t12 's İ<|endoftext|>x 😀\x00 \r\n"
    rows = [
        (None, "first"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, edge_text),
        (4, edge_text),
    ]
    rows += [(5, random_text(1, 60_000)), (6, "=" * 3000)]
    encoder = TextEncoder(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], name), jobs.END_ID
    )
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, rows[::-1], "words", "shard"), encoder, path
    )
    stream = read_token_files(spark, path).orderBy("start").collect()
    expected = reference_token_ids([text for _, text in rows], name)
    assert [row.doc_id for row in stream] == [doc_id for doc_id, _ in rows]
    assert [row.ids for row in stream] == [ids.tobytes() for ids in expected]
    assert [row.start for row in stream] == lengths_to_offsets(
        [len(ids) for ids in expected]
    )[:-1].tolist()

    stored_row = spark.read.parquet(path).filter("doc_id = 5").first()
    for start, end in [(0, 3), (500, 1100), (len(expected[6]) - 2, len(expected[6]))]:
        ids = decode_token_slice(stored_row.words, stored_row.block_offsets, start, end)
        assert ids.tolist() == expected[6][start:end].tolist()


def test_per_word_encoding_matches_reference_tokenizer_on_random_text(spark):
    # The input is synthetic, randomly generated text.
    rng = Random(0)
    edge_cases = [
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\u030c",
        "\u2003",
        "Σ",
    ]
    fragments = [*map(chr, range(0x140)), *(edge_cases + list("  aJ.!ßÿÉ")) * 12]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    ((_, ids, offsets),) = jobs.standard_encoder(spark).encode(
        [pa.record_batch({"text": texts})]
    )
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(
        map(list, reference_token_ids(texts))
    )


def test_empty_input_produces_empty_token_stream(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), jobs.standard_encoder(spark), str(tmp_path / "none")
    )
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
