"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelscore.llm.arrays import flat_values
from panelscore.llm.texts import decode_texts, text_chunks

# Binary token id columns hold little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

_CHUNK_BYTES = 2**20
# Per-worker word cache limits: maximum number of entries and maximum characters per word.
_REMEMBERED_WORDS = 150_000
_REMEMBERED_LENGTH = 32

# Pipeline steps that process each whitespace-delimited word independently of its context and
# split its letters from any trailing punctuation.
_LOWERCASE = {"type": "Lowercase"}
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
]
_WORDWISE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]{{1,{_REMEMBERED_LENGTH}}}[{_PUNCTUATION}]*$"


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether a tokenizer is case-insensitive and known to encode words independently."""
    normalizer = definition["normalizer"] or {}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer])
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    unsafe_regex = re.compile(rf"\s|^[{_LETTERS}{_PUNCTUATION}]*$")
    return (
        _LOWERCASE in normalizers
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first in _WORDWISE_PRE_TOKENIZERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and not any(
            unsafe_regex.search(token["content"])
            for token in definition["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes texts on executors without special tokens, then appends ``end_id`` to each.

    Only the driver reads ``tokenizer_file``. If the tokenizer supports it, workers cache the token
    ids of each word, which produces identical output several times faster. A null or empty text
    produces only ``end_id``. Truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._strategy = (
            _CachedWordEncoder
            if supports_wordwise_encoding(json.loads(definition))
            else _FullTextEncoder
        )
        # Workers reuse broadcast values across tasks, so the encoder added below is reused too.
        self._worker_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column, yielding each chunk with its token ids and text offsets."""
        state = self._worker_state.value
        if "encoder" not in state:
            state["encoder"] = self._strategy(state["definition"])
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            ids, offsets = state["encoder"].encode(decode_texts(chunk["text"]))
            terminated_ids = np.insert(ids, offsets[1:], self._end_id)
            yield chunk, terminated_ids, offsets + np.arange(len(offsets))


class _FullTextEncoder:
    """Runs the full tokenizer pipeline on each text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so extra threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids = partial(_encode_text, self._tokenizer)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets."""
        return flat_values(pa.array(map(self._ids, texts), pa.large_binary()), TOKEN_ID)


class _CachedWordEncoder(_FullTextEncoder):
    """Tokenizes word by word and caches the results.

    Most words are Latin letters with optional trailing punctuation. Preprocessing only maps these
    letters character by character, so they bypass the pipeline and go directly to the model.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        tokenize = self._tokenizer.model.tokenize
        char_map = {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0] for char in _LETTERS
        }

        @lru_cache(_REMEMBERED_WORDS)
        def encode_letters(letters: str) -> bytes:
            return array(
                "I", [token.id for token in tokenize(letters.translate(char_map))]
            ).tobytes()

        self._letter_ids, self._short_ids = encode_letters, lru_cache(
            _REMEMBERED_WORDS
        )(self._ids)

    def _other_ids(self, word: str) -> bytes:
        return (
            self._short_ids(word)
            if len(word) <= _REMEMBERED_LENGTH
            else self._ids(word)
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets."""
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        distinct = words.dictionary
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN)
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(distinct, _LETTERS), distinct)
        parts = _map_distinct(self._letter_ids, letters), _map_distinct(
            self._other_ids, remainders
        )
        encoded = pc.binary_join_element_wise(*parts, b"").cast(pa.large_binary())
        ids, word_offsets = flat_values(encoded.take(words.indices), TOKEN_ID)
        return ids, word_offsets[word_lists.offsets.to_numpy()]


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return array("I", encoding.ids).tobytes()


def _map_distinct(func: Callable[[str], bytes], strings: pa.Array) -> pa.Array:
    dict_encoded = strings.dictionary_encode()
    results = list(map(func, dict_encoded.dictionary.to_numpy(zero_copy_only=False)))
    return pa.array(results, pa.binary()).take(dict_encoded.indices)
