"""Repair conversations so that every turn is valid and roles alternate.

Conversations are repaired in size-bounded *parts*, and almost all fit in a single part. The parts
of a longer conversation are distributed across tasks. Each part reports its minimum-cost state
transitions, a search over these small summaries resolves the state at every part boundary, and the
parts are then repaired independently. The result matches one search over the whole conversation.

The Python UDFs receive only one symbol per row. Spark validates and reassembles the texts.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from panelscore.llm import turn_edits
from panelscore.llm.survivors import Transition, SurvivorPaths
from panelscore.llm.turn_edits import END, OTHER_ROLE, START, UNUSABLE, EditCosts
from panelscore.operators.joins import join_lookup
from panelscore.operators.ranking import with_running_total
from panelscore.sources.scratch import materialize_to_parquet

FAULTS = ("blank", "duplicate", "truncated")
FINDINGS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_ORDER = ["turn", "role", "text"]
_PART = ["conversation", "part"]
# Bytes added to each row's text size. This also bounds the number of rows per part.
_ROW_OVERHEAD = 256
_BOUNDARY_SCHEMA = "struct<entry: int, leave: int, turn: bigint, initial: string>"
_TRANSITION_COSTS_SCHEMA = "array<array<bigint>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = 2**22
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` with minimum-cost edits.

    Returns each ``conv_id`` with its repaired ``messages`` and an ``audit`` string with one letter
    per edit: Keep, Rerole, Delete or Insert. A conversation larger than ``part_bytes`` spans
    several rows with ``whole`` set to false. Read them in ``part`` order and sum these metrics:

    - ``gaps``: turn numbers missing between the first and last turn.
    - ``blank``, ``duplicate``, ``truncated``: row counts by first matching fault. A blank row has
      only whitespace, a duplicate repeats an earlier row's role and text, and a truncated row
      doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted.
    - ``illegal``: invalid role transitions between adjacent rows.
    - ``cost``: total edit cost. Ties go to the lexicographically smallest ``audit``.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    a single space, and all rows with a null ID form one conversation. Text length is unlimited,
    repeated rows count as duplicates, other columns are ignored, and empty input gives an empty
    result.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *[
            F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
            for name in _ORDER[1:]
        ],
    )
    row_bytes = F.octet_length("text").cast("long") + _ROW_OVERHEAD
    oversized_ids = materialize_to_parquet(
        rows.groupBy("conversation")
        .agg(F.sum(row_bytes).alias("weight"))
        .filter(F.col("weight") > part_bytes)
        .drop("weight")
    )
    if oversized_ids.isEmpty():
        return _repair_parts(_as_single_parts(rows), costs)
    small_rows = join_lookup(rows, oversized_ids, ["conversation"], "left_anti")
    oversized_rows = join_lookup(rows, oversized_ids, ["conversation"], "left_semi")
    with_offsets = with_running_total(
        oversized_rows, ["conversation"], _ORDER, row_bytes, "reach"
    )
    with_parts = with_offsets.withColumn(
        "part", F.expr(f"reach div {part_bytes}")
    ).drop("reach")
    return _repair_parts(
        _as_single_parts(small_rows).unionByName(_split_into_parts(with_parts, costs)),
        costs,
    )


def repair_report(repaired: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarize :func:`repair_conversations` output as metrics, audit and digest per conversation.

    ``repaired_sha256`` hashes the messages formatted as ``role:text`` and joined by newlines. An
    ``expected`` ``conv_id`` with no rows gets zeros, an empty audit and the empty string's digest.
    """
    lines = F.transform(
        "messages", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
    )
    transcript = F.array_join(lines, "\n")
    materialized = materialize_to_parquet(
        repaired.select(
            "conv_id",
            *FINDINGS,
            "audit",
            F.when(F.col("whole"), F.sha2(transcript, 256)).alias("repaired_sha256"),
            F.when(~F.col("whole"), transcript.cast("binary")).alias("transcript"),
            "part",
        )
    )
    report = materialized.filter("transcript is null").drop("transcript", "part")
    if not (parts := materialized.filter("transcript is not null")).isEmpty():
        report = report.union(_merge_part_reports(parts, report))
    if expected is None:
        return report
    missing_ids = expected.select("conv_id").subtract(materialized.select("conv_id"))
    defaults = {name: F.lit(0).cast("long") for name in FINDINGS}
    defaults |= {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return report.unionByName(missing_ids.withColumns(defaults))


def _detect_faults(
    rows: DataFrame, part_keys: list[str], seen_before: Column
) -> DataFrame:
    """Collect each part's sorted ``rows``, tagged with their first ``fault``, and ``symbols``."""
    occurrence = F.row_number().over(
        Window.partitionBy(*part_keys, "role", "text").orderBy("turn")
    )
    last_char = F.substring(F.rtrim("text", F.lit(_WHITE_SPACE)), -1, 1)
    fault = (
        F.when(last_char == "", "blank")
        .when(seen_before | (occurrence > 1), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    # Among identical rows, the first occurrence sorts before its duplicates.
    row = F.struct(*_ORDER, occurrence.alias("copy_number"), fault.alias("fault"))

    def to_symbol(row: Column) -> Column:
        initial = _role_initial(row)
        role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
        truncated_symbol = F.when(row.fault == "truncated", F.concat(role, F.lit("~")))
        return truncated_symbol.when(row.fault.isNull(), role).otherwise(UNUSABLE)

    return (
        rows.repartition(*part_keys)
        .select(*part_keys, row.alias("row"))
        .groupBy(*part_keys)
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .withColumn("symbols", F.array_join(F.transform("rows", to_symbol), " "))
    )


def _role_initial(row: Column) -> Column:
    return F.substring(row.role, 1, 1)


def _as_single_parts(rows: DataFrame) -> DataFrame:
    """Treat each conversation as a single part whose boundary (``seam``) runs from START to END."""
    boundary = F.struct(*map(F.lit, (START, END, None, None))).cast(_BOUNDARY_SCHEMA)
    with_faults = _detect_faults(rows, ["conversation"], seen_before=F.lit(False))
    return with_faults.withColumns({"part": F.lit(0).cast("long"), "seam": boundary})


def _split_into_parts(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Group rows into parts and resolve each part's boundary.

    The ``seam`` column holds the entry and exit states, and the preceding turn and role initial.
    """
    dedup_keys = ["conversation", "role", "digest"]
    hashed = materialize_to_parquet(
        rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    first_parts = materialize_to_parquet(
        hashed.groupBy(*dedup_keys).agg(F.min("part").alias("first_part"))
    )
    joined = join_lookup(hashed, first_parts, dedup_keys)
    parts = materialize_to_parquet(
        _detect_faults(joined, _PART, seen_before=F.expr("first_part < part"))
    )

    @F.arrow_udf(_TRANSITION_COSTS_SCHEMA)
    def find_transitions(symbols: pa.Array) -> pa.Array:
        transitions = [
            list(turn_edits.find_segment_transitions(part.split(), costs))
            for part in symbols.to_pylist()
        ]
        return pa.array(transitions, pa.list_(pa.list_(pa.int64())))

    last_row = F.element_at("rows", -1)
    summaries = parts.select(
        *_PART,
        find_transitions("symbols").alias("crossings"),
        last_row.turn.alias("turn"),
        _role_initial(last_row).cast("binary").alias("initial"),
    )
    schema = parts.select(
        *_PART, F.lit(None).cast(_BOUNDARY_SCHEMA.replace("string", "binary"))
    ).schema

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conversation, group in _group_by_key(batches, "conversation"):
            records = [
                (conversation, *boundary)
                for boundary in _resolve_boundaries(group, costs)
            ]
            yield pa.record_batch(list(zip(*records)), to_arrow_schema(schema))

    boundaries = summaries.repartition("conversation").sortWithinPartitions(*_PART)
    boundaries = boundaries.mapInArrow(resolve_partition, schema).toDF(*_PART, "seam")
    return join_lookup(
        parts,
        materialize_to_parquet(
            boundaries.withColumn("seam", F.col("seam").cast(_BOUNDARY_SCHEMA))
        ),
        _PART,
    )


def _group_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
    )


def _resolve_boundaries(
    parts: Iterator[dict], costs: EditCosts
) -> Iterator[tuple[int, tuple]]:
    """Yield each part's number and boundary along one conversation's minimum-cost path."""
    survivors, best_path, prev_row = SurvivorPaths(START), [], (None, None)
    for part in parts:
        best_path += survivors.advance(
            Transition(
                entry_state,
                exit_state,
                cost,
                [(rank, part["part"], (entry_state, exit_state, *prev_row))],
            )
            for entry_state, exit_state, cost, rank in part["crossings"]
        )
        prev_row = part["turn"], part["initial"]
    best_path += survivors.advance(
        move._replace(steps=()) for move in turn_edits.closing_moves(costs)
    )
    *earlier_steps, (_, last_part, (entry_state, _, *prev_row)) = best_path
    yield from (step[1:] for step in earlier_steps)
    yield last_part, (entry_state, END, *prev_row)


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    edit_type = pa.struct(
        {"kind": pa.string(), "initial": pa.string(), "row": pa.int32()}
    )

    @F.arrow_udf("array<struct<kind: string, initial: string, row: int>>")
    def plan_edits(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=256)
        def find_edits(symbols: str, entry_state: int, exit_state: int) -> list[tuple]:
            edits, row_index = [], 0
            for kind, initial in turn_edits.find_min_cost_edits(
                symbols.split(), costs, entry_state, exit_state
            ):
                edits.append((kind, initial, None if kind == "I" else row_index))
                row_index += kind != "I"
            return edits

        for columns in batches:
            edits = map(find_edits, *(column.to_pylist() for column in columns))
            yield pa.array(edits, pa.list_(edit_type))

    rows, boundary = F.col("rows"), F.col("seam")

    def build_message(edit: Column) -> Column:
        new_role = F.when(edit.initial == "u", "user").otherwise("assistant")
        role = F.when(edit.kind == "K", F.get(rows, edit.row).role).otherwise(new_role)
        text = F.coalesce(F.get(rows, edit.row).text, F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    def edit_cost(edit: Column) -> Column:
        is_truncated = F.get(rows, edit.row).fault == "truncated"
        penalty = F.when(is_truncated, costs.truncated).otherwise(0)
        fixed_cost = F.when(edit.kind == "D", costs.delete).when(
            edit.kind == "I", costs.insert
        )
        return fixed_cost.when(edit.kind == "R", costs.rerole + penalty).otherwise(
            penalty
        )

    def count_missing_turns(row: Column, index: Column) -> Column:
        prev_turn = F.when(index > 0, rows[index - 1].turn).otherwise(boundary.turn)
        return F.greatest(row.turn - prev_turn - 1, F.lit(0))

    def is_illegal_transition(row: Column, index: Column) -> Column:
        prev_initial = F.when(index > 0, _role_initial(rows[index - 1])).otherwise(
            boundary.initial
        )
        return ~F.concat(prev_initial, _role_initial(row)).isin("su", "ua", "au")

    def sum_array(values: Column) -> Column:
        non_null = F.array_compact(values).cast("array<bigint>")
        return F.aggregate(non_null, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def count_faults(fault: str) -> Column:
        return sum_array(F.transform(rows, lambda row: row.fault == fault)).alias(fault)

    edits = F.col("edits")
    return parts.withColumn(
        "edits", plan_edits("symbols", boundary.entry, boundary.leave)
    ).select(
        "conversation.conv_id",
        "part",
        (boundary.initial.isNull() & (boundary.leave == END)).alias("whole"),
        F.transform(
            F.filter(edits, lambda edit: edit.kind != "D"), build_message
        ).alias("messages"),
        F.array_join(edits.kind, "").alias("audit"),
        sum_array(F.transform(rows, count_missing_turns)).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_array(F.transform(rows, is_illegal_transition)).alias("illegal"),
        sum_array(F.transform(edits, edit_cost)).alias("cost"),
    )


def _merge_part_reports(parts: DataFrame, report: DataFrame) -> DataFrame:
    """Build one report row per multi-part conversation. Parts must be hashed sequentially."""
    schema = to_arrow_schema(report.schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _group_by_key(batches, "conv_id"):
            findings = Counter()
            audits = []
            digest = hashlib.sha256()
            separator = b""
            for row in rows:
                findings.update({name: row[name] for name in FINDINGS})
                audits.append(row["audit"])
                if row["transcript"]:
                    digest.update(separator + row["transcript"])
                    separator = b"\n"
            summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **findings, **summary}], schema
            )

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(merge_partition, report.schema)
