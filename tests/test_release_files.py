"""End-to-end tests for quarantining malformed lines in CSV releases. All data is synthetic."""

import gzip

import pytest

from panelscore.plans.refresh import full_refresh
from panelscore.sources import csv_files, tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import RELEASE_YEARS
from panelscore.sources.warehouse import Warehouse
from tests.support import to_multiset, recorded_stages, settings

YEARS = ",".join(map(str, RELEASE_YEARS))
HEADER = f"Country Name,Country Code,Indicator Name,Indicator Code,{YEARS}"
METADATA_CSV = (
    "series_code,topic,indicator_name,unit_of_measure,long_definition\nS1,Social,,,\n"
)


def make_csv_line(area, value):
    return f'"Area {area}, Upper",{area},Work,S1{"," * len(RELEASE_YEARS)}{value}'


def test_refresh_quarantines_malformed_lines_and_preserves_tables_on_invalid_release(
    spark, tmp_path
):
    release = tmp_path / "wide_import.csv"
    location = str(tmp_path / "warehouse")
    (release / "more").mkdir(parents=True)
    (tmp_path / "series_meta.csv").write_text(METADATA_CSV)
    truncated = make_csv_line("X", 1)[:30]
    unclosed_quote = make_csv_line("Y", 1)[:9]
    extra_field = make_csv_line("Z", "1,2")
    first_file_lines = [
        HEADER,
        make_csv_line("A", 4),
        unclosed_quote,
        make_csv_line("B", 9),
        "",
        truncated,
    ]
    (release / "first [1].csv").write_text("\r\n".join(first_file_lines), "utf-8-sig")
    second_file_text = "\n".join([HEADER, extra_field, make_csv_line("C", 5), ""])
    (release / "more" / "second.csv.gz").write_bytes(
        gzip.compress(second_file_text.encode())
    )

    scores = full_refresh(spark, str(tmp_path), location).select(
        "country_code", "s_score"
    )
    assert to_multiset(scores) == to_multiset([("A", 0), ("B", 100), ("C", 20)])
    assert to_multiset(
        Warehouse(spark, location).read(tables.BAD_IMPORT_LINES)
    ) == to_multiset(
        [
            ("first [1].csv", 3, f"{unclosed_quote}\r", "quoting"),
            ("first [1].csv", 5, "\r", "empty"),
            ("first [1].csv", 6, truncated, "field_count"),
            ("second.csv.gz", 2, extra_field, "field_count"),
        ]
    )

    (release / "semicolons.csv").write_text(
        f"{make_csv_line('D', 1).replace(',', ';')}\n" * 20
    )
    with pytest.raises(csv_files.UnreadableReleaseError, match="23 of the 28 lines"):
        full_refresh(spark, str(tmp_path), location)
    assert Warehouse(spark, location).read(tables.FINAL_SCORES).count() == 3


def test_malformed_lines_in_large_file_are_numbered_without_shuffling_valid_lines(
    spark, tmp_path, caplog
):
    lines = [
        make_csv_line(n, n)[: 40 if n % 997 == 0 else None] for n in range(1, 20_001)
    ]
    (tmp_path / "wide_import.csv").write_text("\n".join(lines))
    inputs = Inputs(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        with recorded_stages(spark) as stages:
            result = to_multiset(
                inputs.malformed_import_lines.select("line_no", "line_text")
            )
        assert inputs.read("wide_import").count() == 20_000 - 20
    assert result == to_multiset((n, lines[n - 1]) for n in range(997, 20_001, 997))
    assert (
        max(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)
        < 100
    )
    assert "20 of the 20000 lines" in caplog.text


@pytest.mark.parametrize(
    "years",
    [[year + 1 for year in RELEASE_YEARS], RELEASE_YEARS[::-1]],
    ids=["later", "reversed"],
)
def test_rejects_file_with_mismatched_header_years(spark, tmp_path, years):
    (release := tmp_path / "wide_import.csv").mkdir()
    header = HEADER.replace(YEARS, ",".join(map(str, years))).replace(",", '","')
    (release / "sound.csv").write_text(
        "\n".join([HEADER, *[make_csv_line("A", 1)] * 9])
    )
    (release / "moved.csv").write_text(
        f'"{header}"\r\n{make_csv_line("B", 2)}', "utf-8-sig"
    )
    with pytest.raises(
        csv_files.UnreadableReleaseError, match="moved.csv .* 1960 to 2025"
    ):
        Inputs(spark, str(tmp_path)).read("wide_import")


@pytest.mark.parametrize("label", ["{0} [YR{0}]", "y{0}", ""])
def test_tolerates_alternative_year_labels_and_truncated_headers(
    spark, tmp_path, label
):
    header = HEADER.replace(YEARS, ",".join(map(label.format, RELEASE_YEARS)))
    (tmp_path / "wide_import.csv").write_text(
        "\n".join([header, make_csv_line("A", 1999), HEADER[:80]])
    )
    assert Inputs(spark, str(tmp_path)).read("wide_import").count() == 2


def test_read_fails_on_any_malformed_line_when_max_ratio_is_zero(spark, tmp_path):
    (tmp_path / "wide_import.csv").write_text(
        "\n".join([make_csv_line("A", 1)] * 9 + ["cut,off"])
    )
    with settings(spark, {csv_files.MAX_MALFORMED_RATIO_SETTING: "0"}):
        with pytest.raises(csv_files.UnreadableReleaseError):
            Inputs(spark, str(tmp_path)).read("wide_import")
