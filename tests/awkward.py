"""Small input tables that cover many edge cases. All data is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone

from panelscore.config import INCOME_GROUPS
from panelscore.sources.schemas import RELEASE_YEARS

# The last two codes sort one way by code point and the other way in UTF-16.
AREAS = [
    *[f"A{n:02d}" for n in range(36)],
    "",
    "a00",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
HEADER = ["Country Name", "Country Code", "Indicator Name", "Indicator Code"]

METADATA = [
    ("E.GAS", "Environment: Air", "Gas", "MT CO2EQ"),
    ("E.GAS", "Environment: Air", "Gas", "MT CO2EQ"),
    ("E.ECHO", "environmental", "Echo", "Degrees\nCelsius"),
    ("E.FLAT", "Environment", "Flat", None),
    ("E.HUGE", "Environment", "Huge", ""),
    ("S.COARSE", "EDUCATION", "Coarse", "Score on 1-100 scale per 1000 people"),
    ("S.ENDED", "Social", "Ended", "Per 1000 live births"),
    ("S.UNITS", "Social", "Two units", "Percent"),
    ("S.UNITS", "Social", "Two units", None),
    ("G.WILD", "Governance", "Wild", "index (2014-2016=100)"),
    ("G.THIN", "Governance", "Thin", "Percent"),
    ("U.OTHER", "Education: Buildings", "Other", "km"),
    ("X.TOPICS", "Social", "Two topics", "Percent"),
    ("X.TOPICS", "Governance", "Two topics", "Percent"),
    ("X.UNUSED", " Social", "Unused", "Percent"),
    (None, "Social", "No code", "Percent"),
    (None,),
]

# One value generator per indicator, taking an RNG, the area's baseline level and the year.
_VALUE_GENERATORS = {
    "E.GAS": lambda rng, level, year: round(50 - level + rng.gauss(0, 1), 2),
    "E.ECHO": lambda rng, level, year: round(2 * level + rng.gauss(0, 1), 7),
    "E.FLAT": lambda rng, level, year: 7.0 if year >= 2020 else 9.0,
    "E.HUGE": lambda rng, level, year: rng.choice(
        [1e12, 9.99999e11, 2.5e12, 0.0000005, -0.0]
    ),
    "S.COARSE": lambda rng, level, year: float(rng.randrange(3)),
    "S.ENDED": lambda rng, level, year: rng.random() if year < 2020 else None,
    "S.UNITS": lambda rng, level, year: rng.random(),
    "G.WILD": lambda rng, level, year: round(
        rng.uniform(-1, 1) * (30 if year < 2020 else 1), 3
    ),
    "U.OTHER": lambda rng, level, year: rng.choice(
        [1.0, 1.1, 1.2, 1.3, 1.4, 1.5, 1.6, 150.0]
    ),
    "X.TOPICS": lambda rng, level, year: rng.random(),
    "e.gas ": lambda rng, level, year: 1.005,
    None: lambda rng, level, year: 1.0,
}
_YEARS = [1999, 2000, 2003, *range(2013, 2027)]
_EDGE_CASE_CELLS = [
    "",
    " ",
    "..",
    "NaN",
    "1e999",
    "1,204.5",
    "3d",
    ".5",
    "7.",
    " +3 ",
    "1\t",
    "2E-1",
]


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for level, area in enumerate([*AREAS, None]):
        # Every third area reports only two indicators, which produces tied composite scores.
        codes = ["S.COARSE", "U.OTHER"] if level % 3 == 1 else list(_VALUE_GENERATORS)
        for code in codes:
            for year in rng.sample(_YEARS, 14):
                for _ in range(rng.choice([1, 1, 1, 1, 2])):
                    name = rng.choice([f"Area {area}"] * 8 + [f"ÄREA {area}", None])
                    value = (
                        _VALUE_GENERATORS[code](rng, level, year)
                        if rng.random() > 0.05
                        else None
                    )
                    rows.append((name, area, code and code.title(), code, year, value))
    # This indicator has exactly 30% row coverage until a revision pushes it over the threshold.
    sparse_values = [0.5, 1.5, 2.5, *[None] * 7]
    rows += [
        (None, area, "Thin", "G.THIN", 2025, value)
        for area, value in zip(AREAS, sparse_values)
    ]
    rows += [("Area A00", "A00", "Gas", "E.GAS", 2025, 41.0)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _release(rng: random.Random) -> list[tuple]:
    rows = [(*HEADER, *map(str, RELEASE_YEARS))] * 2
    for level, area in enumerate([*AREAS[::2], "NEW", None]):
        for code in rng.sample(list(_VALUE_GENERATORS), 9) + ["E.GAS"]:
            cells = {
                year: _VALUE_GENERATORS[code](rng, level, year)
                for year in [1960, *_YEARS]
            }
            raw_cells = {
                year: repr(value) for year, value in cells.items() if value is not None
            }
            raw_cells.update(
                {year: rng.choice(_EDGE_CASE_CELLS) for year in rng.sample(_YEARS, 3)}
            )
            name = rng.choice([f'Area "{area}", Upper', f"Area {area}", None])
            rows.append(
                (
                    name,
                    area,
                    code and code.title(),
                    code,
                    *map(raw_cells.get, RELEASE_YEARS),
                )
            )
    return rows + rows[5:8] + [("No values", "A01", "Gas", "E.GAS"), (None,)]


def _generate_lines(rng: random.Random, release: list[tuple]) -> list[tuple]:
    lines = ["\N{BYTE ORDER MARK}" + ",".join(release[0]), "", "\r"]
    for row in release:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        terminator = rng.choice(["", "\r"])
        csv.writer(buffer, quoting=quoting, lineterminator=terminator).writerow(row)
        lines.append(buffer.getvalue())
    # Deliberately malformed lines: one truncated, one with an extra field, one with a stray quote.
    lines += [lines[9][:90], "17.5," + lines[10], 'a"' + lines[11]]
    return [(f"drop_{n // 40}.csv", n % 40 + 1, line) for n, line in enumerate(lines)]


def _generate_revisions(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    cell_keys = [(row[1], row[3], row[4]) for row in rng.sample(observations, 150)]
    cell_keys += [
        ("NEW", "E.GAS", 2025),
        ("A02", "NEW.CODE", 2021),
        ("A03", "E.GAS", None),
    ]
    changes = [
        (
            *rng.choice(cell_keys),
            rng.choice([None, 0.5, 1.0, 40.0]),
            operation,
            rng.randrange(300),
        )
        for operation in ["upsert"] * 300 + ["delete"] * 80 + ["UPSERT", "hold", None]
    ]
    echo_rows = [
        row
        for row in observations
        if row[3] == "E.ECHO" and row[1] and row[5] is not None
    ]
    min_row = min(
        (row for row in echo_rows if 2020 <= row[4] <= 2025), key=lambda row: row[5]
    )
    changes += [
        (min_row[1], "E.ECHO", min_row[4], None, "delete", 301),
        ("A05", "G.THIN", 2025, 9.0, "upsert", 301),
        *[
            ("A01", code, year, None, "delete", 301)
            for code in _VALUE_GENERATORS
            for year in (2024, 2025)
        ],
    ]
    rng.shuffle(changes)
    rows = []
    for revision_id, (*change, day) in enumerate(changes):
        published_at = start + timedelta(days=day, hours=rng.choice([0, 23]))
        delay = timedelta(hours=rng.choice([-1, 1, 24, 25, 1000]))
        rows.append((revision_id, *change, published_at, published_at + delay))
    return rows + rng.sample(rows, 40)


def _generate_countries(rng: random.Random) -> list[tuple]:
    parents = {
        area: AREAS[max(n - rng.choice([1, 1, 3]), 0)] for n, area in enumerate(AREAS)
    }
    parents.update(
        {"A10": "A14", "A20": None, "A25": "UNLISTED", "A30": "A31", "A31": "A30"}
    )
    return [
        (
            area,
            f"Area {area}",
            rng.choice(["country"] * 6 + ["aggregate", "district", None]),
            parents[area],
            rng.choice(["North", "North", "North", "South", None]),
            rng.choice([INCOME_GROUPS[n // 10]] * 8 + ["High", None]),
            rng.choice([None, 0, 1000, 7_000_000, 90_000_000_000]),
        )
        for n, area in enumerate(AREAS)
        if area != "a00"
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    release = _release(rng)
    return {
        "observations": observations,
        "wide_import": release,
        "release_lines": _generate_lines(rng, release),
        "revisions": _generate_revisions(rng, observations),
        "countries": _generate_countries(rng),
        "series_meta": METADATA,
        "direction_overrides": [
            ("E.ECHO", "Higher_Better", "Changes the rule"),
            ("E.GAS", "Lower_Better", "Confirms the rule"),
            ("S.UNITS", "Lower_Better", "Has no row to update"),
        ],
        "series_notes": [
            *[("E.GAS", "YR2025", text) for text in ("b", "b", "Ä\nnote", "", None)],
            *[
                ("E.GAS", label, "Undated")
                for label in ("yr2021", "2022", "YR2020\n", None)
            ],
            ("e.flat", "YR2020", "Unknown code"),
            (None, "YR2020", "No code"),
        ],
    }


def make_edge_case_turns() -> list[tuple]:
    """Generate synthetic chat turns with gaps, duplicate turn numbers, nulls and invalid roles."""
    rng = random.Random(0)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    texts = ["Hello.", "Why?", "Yes! ", "Fine.\n", "and then", "", " \t", None]
    return [
        (conv_id, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts))
        for conv_id in range(200)
        for _ in range(rng.randint(1, 8))
    ]
