"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest

from panelscore.llm import jobs
from panelscore.llm.conversations import repair_conversations, repair_report
from panelscore.llm.survivors import Transition, SurvivorPaths
from panelscore.llm.turn_edits import EditCosts, find_min_cost_edits
from tests.llm.corpus import random_text, read_sample_rows
from tests.llm.repairs import find_best_repair, expected_report
from tests.support import to_multiset, make_df, recorded_stages, sample_folder

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, part string, rows string"
)
SYMBOLS = ["s", "u", "a", "?", "-", "s~", "u~", "a~"]


def compute_audit(symbols, costs=EditCosts()):
    return "".join(edit[0] for edit in find_min_cost_edits(symbols, costs))


def brute_force_audit(symbols):
    faults = [
        "blank" if s == "-" else "truncated" if "~" in s else None for s in symbols
    ]
    return find_best_repair([(symbol[0], "") for symbol in symbols], faults)[1]


def make_irregular_turns():
    rng = Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", "", None]
    texts = [None, "", " \t\n\v\f\r", " ", "Yes.", "Yes. \n", "no", "😀?"]

    def make_text():
        return (
            rng.choice(texts)
            if rng.random() < 0.3
            else f"{rng.random()}{rng.choice('..!? ')}"
        )

    sizes = {n: rng.randrange(1, 12) for n in range(150)} | {None: 9, 200: 300}
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * size)]),
            rng.choice(roles),
            make_text(),
        )
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]
    rows += [(201, turn, "user", f"Question {turn}?") for turn in range(101)]
    rows += [(202, 0, "user", "Again?")] * 60 + [
        (203, None, "user", random_text(0, 100_000))
    ]
    return rows + rng.sample(rows, 50)


def test_audit_matches_brute_force_for_all_short_conversations():
    for size in range(5):
        for symbols in product(SYMBOLS, repeat=size):
            assert compute_audit(symbols) == brute_force_audit(symbols)


def test_ties_are_broken_by_earliest_differing_edit():
    rng = Random(1)
    for _ in range(200):
        symbols = rng.choices(
            rng.sample(SYMBOLS, rng.randint(1, 3)), k=rng.randrange(90)
        )
        assert compute_audit(symbols) == brute_force_audit(symbols)
    assert compute_audit("u" * 20_000) == "KR" * 10_000
    assert compute_audit("u" * 20_001) == "KI" + "KR" * 10_000


def test_edits_are_emitted_with_low_lag():
    rng, rows_read = Random(2), 0

    def generate_symbols():
        nonlocal rows_read
        for rows_read in range(1, 20_001):
            yield rng.choice(SYMBOLS) if rng.random() < 0.2 else "au"[rows_read % 2]

    non_insert_edits = (
        edit for edit in find_min_cost_edits(generate_symbols()) if edit[0] != "I"
    )
    assert (
        max(rows_read - rows_emitted for rows_emitted, _ in enumerate(non_insert_edits))
        < 25
    )


def test_survivor_paths_buffer_only_unresolved_steps():
    survivors = SurvivorPaths(0)
    assert survivors.advance([Transition(0, 0, 0, "a"), Transition(0, 1, 0, "b")]) == []
    for _ in range(50):
        assert (
            survivors.advance([Transition(0, 0, 1, "z"), Transition(1, 1, 1, "c")])
            == []
        )
    assert survivors.held_steps == 102
    assert survivors.advance([Transition(1, 0, 0, "a"), Transition(0, 0, 0, "z")]) == [
        "a",
        *"z" * 51,
    ]
    assert survivors.held_steps == 0


def test_custom_edit_costs_are_applied_and_validated():
    assert compute_audit("uua") == "KIKK"
    assert compute_audit("uua", EditCosts(delete=1)) == "DKK"
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_result(spark):
    rows = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
    ]
    rows += [("assistant", " "), ("user", "And th")]
    turns = make_df(
        spark, TURNS_SCHEMA, [(7, 2 * turn, *row) for turn, row in enumerate(rows)]
    )
    (repaired,) = repair_conversations(turns).collect()
    assert repaired.messages == [rows[0], rows[1], ("assistant", "Hello!")]
    assert repaired[2:3] + repaired[4:] == (True, "KKDRDD", 5, 1, 1, 1, 2, 15)


def test_job_matches_reference_implementation(spark):
    turns = [tuple(row.values()) for row in read_sample_rows("conversations")]
    report = repair_report(jobs.repaired_conversations(spark, sample_folder("sf0.01")))
    assert to_multiset(report) == to_multiset(expected_report(turns))


def test_texts_are_shuffled_once(spark):
    total_chars = sum(len(row["text"]) for row in read_sample_rows("conversations"))
    with recorded_stages(spark) as stages:
        repair_report(jobs.repaired_conversations(spark, sample_folder("sf0.01")))
    assert sum(stage.shuffleWriteBytes() > total_chars / 4 for stage in stages) == 1


@pytest.mark.parametrize("part_bytes", [2**22, 1500, 100])
def test_handles_edge_case_turns_at_any_part_size(spark, as_if_large, part_bytes):
    rows = make_irregular_turns()
    turns = make_df(spark, TURNS_SCHEMA, rows).repartition(3)
    repaired = repair_conversations(turns, part_bytes=part_bytes)
    expected_ids = make_df(spark, "conv_id long", [(None,), (1,), (999,), (999,)])
    assert to_multiset(repair_report(repaired, expected_ids)) == to_multiset(
        expected_report(rows, [999])
    )


def test_long_conversation_is_split_across_partitions(spark, as_if_large):
    turns = spark.range(30_000).selectExpr(
        "0L as conv_id",
        "id as turn",
        "if(id % 2 = 0, 'user', 'ai') as role",
        "id || '.' as text",
    )
    repaired = repair_conversations(turns, part_bytes=100_000)
    message_counts = repaired.selectExpr(
        "spark_partition_id() as task", "size(messages) as kept"
    )
    partition_totals = [
        row[1] for row in message_counts.groupBy("task").sum("kept").collect()
    ]
    assert sum(partition_totals) == 30_000 and max(partition_totals) < 12_000


@pytest.mark.parametrize("part_bytes", [2**22, 100])
def test_handles_invalid_utf8(spark, part_bytes):
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8 = pa.array([b"\xff\xfe.", b"cut \xe2\x82"]).view(pa.string())
    turns = pa.table(
        {"conv_id": [1, 1], "turn": [0, 1], "role": invalid_utf8, "text": invalid_utf8}
    )
    repaired = repair_conversations(spark.createDataFrame(turns), part_bytes=part_bytes)
    assert to_multiset(
        repair_report(repaired).select("truncated", "cost")
    ) == to_multiset([(1, 8)])


def test_handles_empty_input(spark):
    assert repair_report(
        repair_conversations(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
