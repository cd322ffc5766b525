"""All mentions of personal data in a corpus, as rows that hold none of that data.

Each text is searched once for formats and for people whom it announces. The names found, and any
that the caller knows, then make up a lexicon that the whole corpus shares. A name that one text
announces is thus found in all others, and a given name gets the gender that most of its titles
show. Words that the corpus often writes in lower case are *ordinary*, and count as names only where
a text leaves no doubt. A corpus without names is spared those further passes.

A row knows its text by two hashes, and its entity by a keyed digest and a first surrogate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelscore.llm import personal_data, surrogates
from panelscore.llm.arrays import mix64, lengths_to_offsets, segment_sums, concat_ranges
from panelscore.llm.bloom import BloomFilter
from panelscore.llm.personal_data import NameCue, Mention, lower_case
from panelscore.llm.texts import code_points, decode_texts, map_characters, text_chunks
from panelscore.operators.joins import join_lookup
from panelscore.sources.scratch import materialize_to_parquet

TEXT_ID = ["text_hash", "text_checksum"]

_MENTION_SCHEMA = (
    "text_hash long, text_checksum long, start int, end int, kind string, entity binary,"
    " model string"
)
# A name may turn out to be a given name, which is replaced whole and not just in its stem.
_NAME_SCHEMA = (
    "word long, word_end int, as_given binary, script string, is_sure boolean, gender string,"
    " follows long"
)
_OTHER, _SPACE, _JOINER, _SMALL, _CAPITAL, _CASELESS = range(6)


class _Words(NamedTuple):
    """Some words of a list of texts: where they are, their keys and how they are written."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    is_small: np.ndarray


def text_id() -> list[Column]:
    """The columns by which mentions refer to a ``text``."""
    return [F.xxhash64("text").alias(TEXT_ID[0]), F.crc32("text").alias(TEXT_ID[1])]


def corpus_mentions(
    docs: DataFrame, key: bytes, given_names: DataFrame | None = None
) -> DataFrame:
    """Each mention's ``TEXT_ID``, ``start``, ``end``, ``kind``, ``entity`` and ``model``.

    Mentions may repeat and overlap. ``given_names`` has a ``name`` and a ``gender``.
    """

    def search(chunk: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        suspects = pc.indices_nonzero(
            pc.match_substring_regex(chunk["text"], personal_data.PII_PREFILTER)
        )
        some = chunk["text"].take(suspects)
        naming = pc.match_substring_regex(
            some, personal_data.NAME_PREFILTER
        ).to_pylist()
        for number, text, may_name in zip(
            suspects.to_pylist(), decode_texts(some), naming
        ):
            for mention in personal_data.formatted_mentions(text):
                yield number, _mention_record(key, mention)
            names = personal_data.find_cued_names(text) if may_name else {}
            for start, word in personal_data.occurrences(text, names):
                yield number, _name_record(key, start, word, names[word])

    texts = docs.select(*text_id(), "text")
    found = _extract_mentions(texts, search)
    names = found.filter("word is not null")
    lexicon = _build_lexicon(names, key, given_names)
    if not lexicon.isEmpty():
        names = _resolve_names(
            names, texts, key, _with_common_word_flag(lexicon, texts, key)
        )
    columns = StructType.fromDDL(_MENTION_SCHEMA).names
    return found.filter("word is null").select(columns).union(names.select(columns))


def _extract_mentions(
    texts: DataFrame, search: Callable[[pa.RecordBatch], Iterable]
) -> DataFrame:
    """Store the mentions that ``search`` gives for each chunk, with the numbers of their texts."""
    fields = StructType.fromDDL(f"{_MENTION_SCHEMA}, {_NAME_SCHEMA}")
    schema = to_arrow_schema(fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 2**21):
            ids = chunk.select(TEXT_ID).to_pylist()
            rows = [ids[number] | mention for number, mention in search(chunk)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return materialize_to_parquet(texts.mapInArrow(apply, fields))


def _mention_record(key: bytes, mention: Mention) -> dict:
    start, end, kind, value = mention
    entity = surrogates.digest(key, kind, value)
    model = surrogates.propose_surrogate(key, kind, value)
    return {"start": start, "end": end, "kind": kind, "entity": entity, "model": model}


def _name_record(key: bytes, start: int, word: str, announcement: NameCue) -> dict:
    return _mention_record(key, personal_data.name_mention(start, word)) | {
        "word": _hash_words([word], key).item(),
        "word_end": start + len(word),
        "as_given": surrogates.digest(key, surrogates.LEARNED_NAME, word),
        "script": personal_data.detect_script(word),
        **announcement._asdict(),
    }


def _hash_spans(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray, key: bytes
) -> np.ndarray:
    """A keyed hash of each stretch of characters, whatever their case."""
    lengths = ends - starts
    salt = np.frombuffer(surrogates.digest(key, "salt", ""), np.uint64)[0]
    letters = map_characters(
        points[concat_ranges(starts, lengths)], lambda c: ord(lower_case(c))
    )
    placed = (concat_ranges(0, lengths) << 32 | letters).view(np.uint64)
    return segment_sums(
        mix64(placed ^ salt), lengths_to_offsets(lengths), np.uint64
    ).view(np.int64)


def _hash_words(words: list[str], key: bytes) -> np.ndarray:
    points, offsets = code_points(words)
    return _hash_spans(points, offsets[:-1], offsets[1:], key)


def _character_class(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return (
            _SMALL
            if character.islower()
            else _CAPITAL if character.isupper() else _CASELESS
        )
    return _SPACE if character.isspace() else _JOINER if character in "-'’" else _OTHER


def _find_candidate_words(
    strings: list[str], key: bytes, wanted: BloomFilter
) -> _Words:
    """The words that a filter may hold. One in lower case counts only as a word of prose."""
    points, offsets = code_points([f" {string}  " for string in strings])
    classes = map_characters(points, _character_class)
    inside = classes >= _SMALL
    inside[1:-1] |= (classes[1:-1] == _JOINER) & inside[:-2] & (classes[2:] == _CAPITAL)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    keys = _hash_spans(points, starts, ends, key)
    is_small = classes[starts] == _SMALL
    spaced = classes == _SPACE
    in_prose = spaced[starts - 1] & (spaced[ends] | spaced[ends + 1])
    kept = wanted.may_contain(keys) & (in_prose | ~is_small)
    owners = offsets.searchsorted(starts[kept], "right") - 1
    origins = offsets[owners] + 1
    return _Words(
        owners, starts[kept] - origins, ends[kept] - origins, keys[kept], is_small[kept]
    )


def _broadcast_lexicon_filter(lexicon: DataFrame) -> Broadcast:
    built = BloomFilter.of(lexicon.selectExpr("word as key"), lexicon.count())
    return lexicon.sparkSession.sparkContext.broadcast(built)


def _build_lexicon(
    names: DataFrame, key: bytes, given_names: DataFrame | None
) -> DataFrame:
    """Each name's ``word``, with a ``gender``, known or not, if it is mostly a given name."""
    evidence = names.select("word", "gender", F.lit(False).alias("is_declared"))
    if given_names is not None:

        @F.arrow_udf("long")
        def word_of(written: pa.Array) -> pa.Array:
            return pa.array(_hash_words(decode_texts(written), key))

        declared = given_names.select(word_of("name"), F.lower("gender"), F.lit(True))
        evidence = evidence.union(declared)
    gender = F.col("gender")
    is_declared = F.col("is_declared")
    known = F.when(gender.isin(*personal_data.GENDERS), gender)
    votes = [
        F.mode(vote, deterministic=True) for vote in (F.when(is_declared, known), known)
    ]
    is_given = F.bool_or(is_declared) | (2 * F.count(gender) >= F.count("*"))
    decided = F.when(is_given, F.coalesce(*votes, F.lit(personal_data.UNKNOWN_GENDER)))
    return materialize_to_parquet(evidence.groupBy("word").agg(decided.alias("gender")))


def _with_common_word_flag(
    lexicon: DataFrame, texts: DataFrame, key: bytes
) -> DataFrame:
    """Add ``is_ordinary``: whether a third or more of a word's uses are in lower case."""
    wanted = _broadcast_lexicon_filter(lexicon)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = _find_candidate_words(
                decode_texts(chunk["text"]), key, wanted.value
            )
            keys, numbers, uses = np.unique(
                words.keys, return_inverse=True, return_counts=True
            )
            small = np.bincount(numbers[words.is_small], minlength=len(keys))
            yield pa.record_batch({"word": keys, "uses": uses, "small": small})

    usage = (
        texts.select("text")
        .mapInArrow(tally, "word long, uses long, small long")
        .groupBy("word")
        .agg((3 * F.sum("small") >= F.sum("uses")).alias("is_ordinary"))
    )
    return materialize_to_parquet(
        lexicon.join(usage, "word", "left").fillna({"is_ordinary": False})
    )


def _resolve_names(
    announced: DataFrame, texts: DataFrame, key: bytes, lexicon: DataFrame
) -> DataFrame:
    """The announced names, the lexicon's wherever they stand, and surnames after its given ones."""
    proper = lexicon.filter("not is_ordinary")
    wanted = _broadcast_lexicon_filter(proper)
    unsure = NameCue(is_sure=False, gender=None)

    def search(chunk: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        done = 0
        for part in text_chunks([chunk]):
            strings = decode_texts(part["text"])
            words = _find_candidate_words(strings, key, wanted.value)
            capitalized = (column[~words.is_small].tolist() for column in words[:4])
            for number, start, end, word in zip(*capitalized):
                yield done + number, _name_record(
                    key, start, strings[number][start:end], unsure
                )
                if after := personal_data.NEXT_NAME.match(strings[number], end):
                    surname = _name_record(
                        key, after.start("name"), after["name"], unsure
                    )
                    yield done + number, surname | {"follows": word}
            done += len(part)

    bare = _extract_mentions(texts, search)
    given = proper.filter("gender is not null").selectExpr("word as follows")
    known = join_lookup(bare.filter("follows is null"), proper, ["word"], "left_semi")
    following = join_lookup(
        bare.filter("follows is not null"), given, ["follows"], "left_semi"
    )
    names = announced.unionByName(known).unionByName(following).drop("gender")
    has_pool = (
        F.col("gender").isin(*personal_data.GENDERS) & F.col("script").isNotNull()
    )
    as_learned = {
        "kind": F.lit(surrogates.LEARNED_NAME),
        "end": F.col("word_end"),
        "entity": F.col("as_given"),
        "model": F.concat_ws(" ", "script", "gender"),
    }
    is_learned = has_pool & (F.col("kind") == "surname")
    return materialize_to_parquet(
        join_lookup(names, lexicon, ["word"], "left")
        .filter("is_sure or is_ordinary is not true")
        .withColumns(
            {
                c: F.when(is_learned, v).otherwise(F.col(c))
                for c, v in as_learned.items()
            }
        )
    )
