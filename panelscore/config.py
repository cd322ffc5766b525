"""Scoring configuration: constants, classification rules and methodology options."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

PILLARS = ("E", "S", "G")
HIGHER_BETTER = "Higher_Better"
LOWER_BETTER = "Lower_Better"
INCOME_GROUPS = ("low", "lower_middle", "upper_middle", "high")


@dataclass(frozen=True)
class Rules:
    """Ordered ``(outcome, patterns)`` cases, where the first match wins.

    A pattern must match the entire text. ``%`` matches any sequence of characters and everything
    else is literal. Null text matches no pattern and falls back to ``default``.
    """

    cases: tuple[tuple[str, tuple[str, ...]], ...]
    default: str
    case_sensitive: bool = False


def contains_patterns(*phrases: str) -> tuple[str, ...]:
    """Build patterns that match any text containing one of the phrases."""
    return tuple(f"%{phrase}%" for phrase in phrases)


# Maps topics to pillars. U marks an unclassified topic.
TOPIC_RULES = Rules(
    cases=(
        ("E", ("Environment%",)),
        ("G", ("Governance%",)),
        ("S", ("Social%", "Education")),
    ),
    default="U",
)

# Infers an indicator's direction (higher or lower is better) from its unit of measure.
DIRECTION_RULES = Rules(
    cases=(
        (
            LOWER_BETTER,
            contains_patterns(
                "Mt CO2eq",
                "kg of oil equivalent",
                "Degrees%Celsius",
                "microgram per cubic meter",
                "t CO2e/capita",
            ),
        ),
        (
            HIGHER_BETTER,
            contains_patterns(
                "index (2014-2016=100)",
                "Score on 1-100 scale",
                "Standardized scores",
                "Standardized value",
            ),
        ),
        (
            LOWER_BETTER,
            contains_patterns(
                "Per 1000 live births", "Per 1000 people", "MJ per 2021 USD PPP GDP"
            ),
        ),
    ),
    default=HIGHER_BETTER,
)

# The rationale shown in the drill-down view for each unit type.
RATIONALE_RULES = Rules(
    cases=(
        ("Emissions reduction drives higher ESG scores", contains_patterns("Mt CO2eq")),
        (
            "Pre-normalized index; higher inherently better",
            contains_patterns("index (2014-2016=100)"),
        ),
        (
            "Pre-normalized score; higher inherently better",
            contains_patterns("Score on 1-100 scale"),
        ),
        (
            "Mortality proxy; lower = better health outcomes",
            contains_patterns("Per 1000 live births"),
        ),
        ("Access/participation metric; higher = broader coverage", ("%",)),
    ),
    default="Semantic heuristic from unit measurement",
)

# (code, direction, reason) for public development indicators whose unit implies the wrong direction.
STANDARD_OVERRIDES = (
    (
        "EG.ELC.COAL.ZS",
        LOWER_BETTER,
        "Coal is the most polluting way to make electricity",
    ),
    ("EG.USE.COMM.FO.ZS", LOWER_BETTER, "Relying on fossil fuels locks in emissions"),
    ("EN.CLC.CDDY.XD", LOWER_BETTER, "Hotter weather takes more energy for cooling"),
    ("EN.CLC.HDDY.XD", LOWER_BETTER, "Colder weather takes more energy for heating"),
    ("EN.CLC.HEAT.XD", LOWER_BETTER, "Days of extreme heat endanger health and work"),
    ("EN.LND.LTMP.DC", LOWER_BETTER, "Hotter ground strains crops and ecosystems"),
    (
        "EN.MAM.THRD.NO",
        LOWER_BETTER,
        "Each threatened mammal is a species that may be lost",
    ),
    ("ER.H2O.FWST.ZS", LOWER_BETTER, "Water stress leaves no reserve for a drought"),
    ("ER.H2O.FWTL.ZS", LOWER_BETTER, "Heavy withdrawals run down rivers and aquifers"),
    ("NY.ADJ.DFOR.GN.ZS", LOWER_BETTER, "Felling beyond regrowth uses up the forests"),
    ("NY.ADJ.DRES.GN.ZS", LOWER_BETTER, "Income from depleting resources cannot last"),
    (
        "SH.DTH.COMM.ZS",
        LOWER_BETTER,
        "Most deaths from infection or hunger are avoidable",
    ),
    ("SH.MED.BEDS.ZS", HIGHER_BETTER, "More hospital beds can care for more patients"),
    ("SH.STA.OWAD.ZS", LOWER_BETTER, "Excess weight leads to chronic illness"),
    ("SI.POV.DDAY", LOWER_BETTER, "It counts the people who live in extreme poverty"),
    ("SI.POV.GINI", LOWER_BETTER, "The index rises as incomes grow more unequal"),
    (
        "SI.POV.NAHC",
        LOWER_BETTER,
        "It counts the people whom their own country deems poor",
    ),
    (
        "SI.POV.UMIC",
        LOWER_BETTER,
        "It counts the people who are poor by middle-income standards",
    ),
    (
        "SI.SPR.PGAP",
        LOWER_BETTER,
        "The gap is how far incomes fall short of prosperity",
    ),
    ("SL.TLF.0714.ZS", LOWER_BETTER, "Children who work miss out on school"),
    (
        "SL.UEM.NEET.FE.ZS",
        LOWER_BETTER,
        "Young women outside work and study lose prospects",
    ),
    (
        "SL.UEM.NEET.ME.ZS",
        LOWER_BETTER,
        "Young people outside work and study lose prospects",
    ),
    (
        "SL.UEM.TOTL.ZS",
        LOWER_BETTER,
        "It counts the people who seek work and find none",
    ),
    ("SN.ITK.DEFC.ZS", LOWER_BETTER, "It counts the people who lack enough to eat"),
    (
        "SP.UWT.TFRT",
        LOWER_BETTER,
        "It counts the women who want contraception and lack it",
    ),
)


@dataclass(frozen=True)
class ScoringConfig:
    """All scoring parameters. The defaults match the published methodology.

    Attributes:
        first_year, last_year: Inclusive range of scored years. ``None`` means no upper bound.
        baseline_years: Inclusive range of years used for each indicator's normalization bounds.
        report_year: The year that reports cover.
        coverage_threshold: The percentage that an indicator's coverage must exceed.
        coverage_basis: ``rows`` measures coverage against the input rows, ``grid``
            against every combination of area and year.
        bound_percentiles: Baseline percentiles to use instead of the minimum and maximum.
        clamp: Whether to clamp scores to the range 0 to 100.
        flat_score: The score assigned to every value when an indicator's bounds are equal.
        on_overflow: Whether a number too large for the normalized table is stored as null
            and reported, or fails the job.
        missing_pillar: Whether a pillar without scores counts as zero or is skipped.
        tier_buckets: Buckets per year. The first is High, the last Low, the others Medium.
        expected_indicators: The number of E, S and G indicators in a complete report.
        complete_count, good_count: The minimum number of scores for each data-quality label.
    """

    first_year: int = 2000
    last_year: int | None = None
    baseline_years: tuple[int, int] = (2020, 2025)
    report_year: int = 2025
    coverage_threshold: float = 30
    coverage_basis: Literal["rows", "grid"] = "rows"
    bound_percentiles: tuple[int, int] | None = None
    clamp: bool = False
    flat_score: float = 50
    on_overflow: Literal["null", "error"] = "null"
    missing_pillar: Literal["zero", "skip"] = "zero"
    tier_buckets: int = 5
    expected_indicators: tuple[int, int, int] = (35, 28, 17)
    complete_count: int = 68
    good_count: int = 60
    topic_rules: Rules = TOPIC_RULES
    direction_rules: Rules = DIRECTION_RULES
    rationale_rules: Rules = RATIONALE_RULES

    def __post_init__(self) -> None:
        low, high = self.bound_percentiles or (1, 100)
        checks = {
            "last_year precedes first_year": (self.last_year or self.first_year)
            >= self.first_year,
            "baseline_years must ascend": self.baseline_years[0]
            <= self.baseline_years[1],
            "coverage_basis must be rows or grid": self.coverage_basis
            in ("rows", "grid"),
            "bound_percentiles must ascend from 1 to 100": 1 <= low <= high <= 100,
            "on_overflow must be null or error": self.on_overflow in ("null", "error"),
            "missing_pillar must be zero or skip": self.missing_pillar
            in ("zero", "skip"),
            "tier_buckets must be at least 2": self.tier_buckets >= 2,
            "expected_indicators must be three positive counts": (
                len(self.expected_indicators) == len(PILLARS)
                and min(self.expected_indicators) > 0
            ),
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    @classmethod
    def from_dict(cls, fields: dict) -> ScoringConfig:
        """Rebuild a config from its ``dataclasses.asdict`` form after a JSON round trip."""

        def deserialize(value: object) -> object:
            if isinstance(value, dict):
                return Rules(
                    **{name: deserialize(item) for name, item in value.items()}
                )
            return tuple(map(deserialize, value)) if isinstance(value, list) else value

        return cls(**{name: deserialize(value) for name, value in fields.items()})

    @property
    def grid_years(self) -> tuple[int, int]:
        """The first and last year in which every area is expected to report."""
        return self.first_year, self.last_year or self.report_year


DEFAULT = ScoringConfig()
