"""Tests for parsing wide-format releases and unpivoting them into long-format panels."""

import csv
import io
import random

import pytest

from panelscore.operators import reshape
from panelscore.plans.preparation import load_metadata, long_panel_build, wide_export
from panelscore.sources import csv_files, tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.warehouse import Warehouse
from tests.support import to_multiset, make_df, settings, write_inputs

IDENTIFIER_COLUMNS_SCHEMA = (
    "column1 string, column2 string, column3 string, column4 string"
)
METADATA_HEADER = "series_code,topic,indicator_name,unit_of_measure,long_definition"


def test_classifies_numeric_blank_and_unparseable_cells(spark):
    numbers = {
        "1": 1.0,
        " -2.5 ": -2.5,
        ".5": 0.5,
        "7.": 7.0,
        "+3E2": 300.0,
        "1e-999": 0.0,
    }
    blanks = [None, "", "   "]
    invalid = [
        "..",
        ".",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "1,2",
        "3d",
        "0x1A",
        "1\n",
        "\t",
        "１２",
    ]
    rows = [("n", "c", "i", text, text) for text in [*numbers, *blanks, *invalid]]
    wide_df = reshape.parse_release(
        make_df(spark, f"{IDENTIFIER_COLUMNS_SCHEMA}, column5 string", rows)
    )
    assert (
        dict(reshape.to_long(wide_df).select("indicator_code", "value").collect())
        == numbers
    )
    assert to_multiset(
        reshape.unreadable_cells(wide_df).select("cell_text")
    ) == to_multiset(zip(invalid))


def test_accepts_named_and_numeric_year_columns(spark):
    schema = f"{IDENTIFIER_COLUMNS_SCHEMA}, `[1999]` double, `2005` string, y2001 int"
    rows = [
        ("Country Name", "Country Code", "", "", 1999.0, "2005", 2001),
        (None, "c", "n", "i", 0.1, "2", 3),
        ("country name", "d", "n", "i", float("nan"), None, None),
    ]
    long_df = reshape.to_long(reshape.parse_release(make_df(spark, schema, rows)))
    assert to_multiset(long_df.select("year", "value")) == to_multiset(
        [(1999, 0.1), (2005, 2.0), (2001, 3.0)]
    )


@pytest.mark.parametrize(
    "columns", ["notes string", "column6 string", "`1960` int, y1960 int"]
)
def test_rejects_invalid_or_duplicate_year_columns(spark, columns):
    with pytest.raises(ValueError, match="names no year"):
        reshape.normalize_column_names(
            make_df(spark, f"{IDENTIFIER_COLUMNS_SCHEMA}, {columns}", [])
        )


def test_pivot_unpivot_round_trip(spark):
    rng = random.Random(0)
    rows = [
        (None, area, "n", code, year, rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 15))
        for area in ["A", "", None]
        for code in "xy"
        for year in rng.sample(range(1960, 2026), 20)
    ]
    wide_df = reshape.to_wide(make_df(spark, "observations", rows))
    assert to_multiset(
        reshape.to_long(reshape.normalize_column_names(wide_df))
    ) == to_multiset(rows)


def test_csv_write_parse_round_trip(spark):
    rng, records, lines = random.Random(0), [], []
    tokens = ['"', '"', ",", " ", "\\", "a", "é", "#", "\t", "'", "\r", "null"]
    for line_no in range(400):
        fields = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(70)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(fields)
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        lines.append(("f", line_no, bom + buffer.getvalue()[: rng.choice([-1, -2])]))
        records.append(("f", line_no, *[field or None for field in fields]))
    assert to_multiset(
        csv_files.parse_lines(make_df(spark, "release_lines", lines))
    ) == to_multiset(records)


def test_malformed_lines_are_quarantined_with_reason(spark):
    # These malformed lines are synthetic test data.
    malformed = {
        "\r": "empty",
        "," * 68: "field_count",
        "," * 70: "field_count",
        'a"b' + "," * 69: "quoting",
        '"a"b' + "," * 69: "quoting",
        "," * 69 + '"cut': "quoting",
    }
    lines = make_df(
        spark, "release_lines", [("f", n, text) for n, text in enumerate(malformed)]
    )
    assert csv_files.parse_lines(lines).isEmpty()
    assert (
        dict(
            csv_files.select_malformed_lines(lines)
            .select("line_text", "reason")
            .collect()
        )
        == malformed
    )


def test_metadata_load_preserves_special_characters(spark, tmp_path):
    records = '" A ","a ""b"", c","","back\\","two\nlines\r\nand \\"" more"\n,,,,\n'
    (tmp_path / "files").mkdir()
    for name in ("one.csv", "two.csv"):
        (tmp_path / "files" / name).write_text(
            f"{METADATA_HEADER}\n{records}", "utf-8-sig"
        )
    loaded = load_metadata(spark, str(tmp_path / "files"), str(tmp_path / "warehouse"))
    expected_row = (" A ", 'a "b", c', None, "back\\", 'two\nlines\r\nand \\" more')
    assert to_multiset(loaded) == {expected_row: 2, (None,) * 5: 2}


def test_metadata_load_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "meta.csv").write_text(
        f"{METADATA_HEADER.replace('topic', 'theme')}\na,b,c,d,e\n"
    )
    with pytest.raises(ValueError, match="lacks topic"):
        load_metadata(spark, str(tmp_path / "meta.csv"))


def test_metadata_load_accepts_extra_and_reordered_columns(spark, tmp_path):
    folder = tmp_path / "series_meta.csv"
    folder.mkdir()
    (folder / "plain.csv").write_text(f"{METADATA_HEADER}\na,b,c,d,e\n")
    header = "Topic,licence,long_definition,series_code,unit_of_measure,indicator_name,"
    (folder / "full [v2].csv").write_text(f'{header}\nb,"x,y",e,a,d,c,\n', "utf-8-sig")
    assert to_multiset(Inputs(spark, str(tmp_path)).read("series_meta")) == {
        tuple("abcde"): 2
    }


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}\r" * (line_no % 7) for line_no in range(1, 5000)]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        numbered = csv_files.read_numbered_lines(spark, [str(tmp_path / "large.csv")])
    assert len(numbered.inputFiles()) > 10
    assert to_multiset(numbered) == to_multiset(
        ("large.csv", *line) for line in enumerate(lines, start=1)
    )


def test_export_preserves_all_years_and_series_and_reports_conflicts(spark, tmp_path):
    values = [("A", 2026, 1.0), ("A", 1950, 2.0), ("A", 1950, 3.0), ("B", 2000, None)]
    rows = [("n", area, "i", "X", year, value) for area, year, value in values]
    folder = write_inputs(tmp_path / "in", observations=rows)
    location = str(tmp_path / "out")
    exported = wide_export(spark, folder, location).select(
        "country_code", "y1950", "y2026"
    )
    assert to_multiset(exported) == to_multiset([("A", 3.0, 1.0), ("B", None, None)])
    conflicts = Warehouse(spark, location).read(tables.EXPORT_CONFLICT_REPORT)
    assert to_multiset(conflicts) == {("n", "A", "i", "X", 1950, 2.0, 3.0): 1}


def test_reads_inputs_from_csv_files(spark, awkward_folder, tmp_path):
    with open(
        tmp_path / "wide_import.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file).writerows(
            Inputs(spark, awkward_folder).read("wide_import").collect()
        )
    # CSV does not distinguish empty strings from nulls.
    expected = long_panel_build(spark, awkward_folder).replace("", None)
    assert to_multiset(long_panel_build(spark, str(tmp_path))) == to_multiset(expected)
    with pytest.raises(FileNotFoundError, match="series_meta"):
        Inputs(spark, str(tmp_path)).read("series_meta")
