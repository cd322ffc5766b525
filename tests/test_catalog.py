"""Tests for classifying indicators by their metadata."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelscore.config import DIRECTION_RULES, RATIONALE_RULES, TOPIC_RULES, Rules
from panelscore.functions.rules import first_match
from panelscore.operators.catalog import overrides_to_df
from panelscore.plans import preparation
from panelscore.sources import tables
from panelscore.sources.warehouse import Warehouse
from panelscore.stages.building import merge_overrides
from tests.support import to_multiset, make_df


def evaluate_rules(spark, rules, texts):
    df = make_df(spark, "text string", zip(texts))
    return dict(df.select("text", first_match(F.col("text"), rules)).collect())


def test_topic_classification(spark):
    expected = {
        "ENVIRONMENTAL\nhazards": "E",
        "governance": "G",
        "Social: Work": "S",
        "education": "S",
        "Education\n": "U",
        "Education: Buildings": "U",
        " Social": "U",
        "": "U",
        None: "U",
    }
    assert evaluate_rules(spark, TOPIC_RULES, expected) == expected


def test_first_matching_direction_rule_takes_precedence(spark):
    lower = [
        "Standardized value of mt co2eq",
        "Degrees (Celsius)",
        "Beds per 1000 people",
    ]
    higher = [
        "Celsius degrees",
        "Index (2014-2016=100) per 1000 people",
        "Per 1,000 people",
        None,
    ]
    expected = dict.fromkeys(lower, "Lower_Better") | dict.fromkeys(
        higher, "Higher_Better"
    )
    assert evaluate_rules(spark, DIRECTION_RULES, expected) == expected


def test_only_null_unit_gets_default_rationale(spark):
    actual = evaluate_rules(spark, RATIONALE_RULES, ["", "Degrees Celsius", None])
    assert (
        actual[""]
        == actual["Degrees Celsius"]
        != actual[None]
        == RATIONALE_RULES.default
    )


def test_patterns_support_only_percent_wildcard_and_optional_case_sensitivity(spark):
    rules = Rules(cases=(("hit", ("a_[b].%",)),), default="miss")
    texts = ["a_[b].c", "A_[B].", "ax[b].c", "a_b!c"]
    assert list(evaluate_rules(spark, rules, texts).values()) == [
        "hit",
        "hit",
        "miss",
        "miss",
    ]
    assert (
        evaluate_rules(spark, replace(rules, case_sensitive=True), texts)["A_[B]."]
        == "miss"
    )


def test_rows_with_null_or_conflicting_keys_are_quarantined(
    spark, awkward_folder, tmp_path
):
    preparation.category_lookup(spark, awkward_folder, str(tmp_path))
    preparation.direction_rules(spark, awkward_folder, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    null_code_counts = {(None, "null_code"): 2}
    for table, code in [(tables.BAD_TOPICS, "X.TOPICS"), (tables.BAD_UNITS, "S.UNITS")]:
        rejected = to_multiset(warehouse.read(table).select("series_code", "reason"))
        assert rejected == {**null_code_counts, (code, "conflict"): 2}


def test_overrides_update_but_never_insert(spark, awkward_folder, tmp_path):
    overrides = [
        ("U.OTHER", "Lower_Better", "Shorter is better"),
        ("NONE", "Lower_Better", "?"),
    ]
    merged = to_multiset(
        preparation.direction_table(
            spark, awkward_folder, tmp_path, overrides=overrides
        )
    )
    assert ("U.OTHER", "km", "Lower_Better", "Shorter is better") in merged
    assert all(code != "NONE" for code, *_ in merged)

    with Warehouse(spark, str(tmp_path)).draft() as draft:
        merge_overrides(draft, overrides)
    assert to_multiset(draft.read(tables.DIRECTIONS)) == merged
    assert to_multiset(draft.read(tables.OVERRIDE_REPORT)) == {(1,): 1}


@pytest.mark.parametrize(
    "overrides", [[("A", "Lower_Better", "")] * 2, [("A", "lower", "")]]
)
def test_invalid_overrides_are_rejected(spark, overrides):
    with pytest.raises(ValueError, match="override"):
        overrides_to_df(spark, overrides)


def test_invalid_footnotes_are_reported(spark, awkward_folder, tmp_path):
    preparation.footnoted_observations(spark, awkward_folder, str(tmp_path))
    reasons = to_multiset(
        Warehouse(spark, str(tmp_path))
        .read(tables.UNUSABLE_NOTES_REPORT)
        .select("reason")
    )
    assert reasons == {("bad_year_label",): 4, ("no_text",): 1, ("null_code",): 1}
