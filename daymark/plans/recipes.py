"""Feature recipes: which of the 46 switches a run enables, and which columns it excludes from the model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any, TypeVar

from daymark.functions.statistics import PriorMean, RelativeFrequency, TargetMean
from daymark.layout import (
    CLICK,
    CATEGORICAL_COLUMNS,
    COUNT_ENCODED_COLUMNS,
    CROSSES,
    FIRST_RECENT_DAY,
    INSTALL,
    HIGH_CARDINALITY_COLUMNS,
    MAIN_CROSSES,
    NUMERIC_COLUMNS,
    REDUNDANT,
    VALID_DAY,
    field_names,
)
from daymark.operators.history import (
    ALL_EARLIER,
    PREVIOUS_DAY,
    TRAILING_WEEK,
    HistoryEncoding,
    HybridLookbackWindow,
    LookbackWindow,
)

Definition = TypeVar("Definition")

# Input columns and output name patterns for each feature family.
MAIN_COUNT = "f_42"
COUNT_RATIO = "count_ratio_{}"
COUNT_RATIO_DIVISORS = field_names(51, *range(64, 71))
NULL_FLAG_COLUMNS = field_names(43, 64)
BINNED_COLUMN = "f_43"
BIN_OUTPUT = "feat_f_43"
FREQUENCY = "feat_frequency_{}"
CROSS_OUTPUTS = {"{}": "whole", "{}_le": "frozen"}
RUNNING_COUNT = "cumcount_{}"
RUNNING_MEAN = "cummean_f42"
RUNNING_MEAN_KEYS = field_names(2, 4)

# Maps each switch to its (output, numerator, denominator) columns.
RATIOS = {
    "ratio_f_51": ("feat_f_51", "f_43", "f_51"),
    "ratio_f_56": ("feat_f_56", "f_51", "f_56"),
    "ratio_f_55": ("feat_f_55", "f_55", "f_57"),
    "ratio_f_61": ("feat_f_61", "f_61", "f_63"),
    "ratio_f_66": ("feat_f_66", "f_66", "f_70"),
}
CROSS_SWITCHES = {f"cross_{name}": name for name in CROSSES}
# The weekly mean excludes the previous day, which has its own switch.
DAILY_MEANS = {
    "daily_mean_all_earlier": ("daily_f_42_all_days", ALL_EARLIER),
    "daily_mean_last_week": ("daily_f_42_7_days", LookbackWindow(7, 2)),
    "daily_mean_week_ago": ("daily_f_42_before_7_days", LookbackWindow(7, 7)),
    "daily_mean_previous_day": ("daily_f_42_1_days", PREVIOUS_DAY),
}
OUT_OF_FOLD = {
    "click_target_out_of_fold": ("click_oof_{}", CLICK),
    "install_target_out_of_fold": ("install_oof_{}", INSTALL),
}
CALENDAR = {"week": "week", "weekday": "week_of_days", "weekday_phase": "new_f_9"}
# Feature families that are cached as side tables between runs.
STORED_FAMILIES = ("share_trailing_week", "share_all_earlier", "share_hybrid")


def history_encodings(
    smoothing: float = 0.1, valid_day: int = VALID_DAY
) -> dict[str, HistoryEncoding]:
    """Return the point-in-time encodings, keyed by switch.

    Hybrid encodings use the previous day for train rows and all earlier days for later rows.
    """
    hybrid = HybridLookbackWindow(PREVIOUS_DAY, ALL_EARLIER, valid_day)
    click_mean = TargetMean(CLICK, smoothing)
    install_mean = TargetMean(INSTALL, smoothing)
    return {
        "share_previous_day": HistoryEncoding(
            "{}_count_full", COUNT_ENCODED_COLUMNS, RelativeFrequency(), PREVIOUS_DAY
        ),
        "share_trailing_week": HistoryEncoding(
            "{}_count_full_7days",
            HIGH_CARDINALITY_COLUMNS,
            RelativeFrequency(),
            TRAILING_WEEK,
        ),
        "share_all_earlier": HistoryEncoding(
            "{}_count_full_days",
            HIGH_CARDINALITY_COLUMNS,
            RelativeFrequency(),
            ALL_EARLIER,
        ),
        "share_hybrid": HistoryEncoding(
            "{}_count_full_daysv2",
            HIGH_CARDINALITY_COLUMNS,
            RelativeFrequency(),
            hybrid,
        ),
        "click_target_hybrid": HistoryEncoding(
            "click_te_{}", HIGH_CARDINALITY_COLUMNS, click_mean, hybrid
        ),
        "click_target_previous_day": HistoryEncoding(
            "click_tev2_{}", HIGH_CARDINALITY_COLUMNS, click_mean, PREVIOUS_DAY
        ),
        "click_target_all_earlier": HistoryEncoding(
            "click_tev3_{}", HIGH_CARDINALITY_COLUMNS, click_mean, ALL_EARLIER
        ),
        "install_target_hybrid": HistoryEncoding(
            "install_te_{}", field_names(13, 15, 18), install_mean, hybrid
        ),
        "click_prior_mean": HistoryEncoding(
            "click_ce_{}", HIGH_CARDINALITY_COLUMNS, PriorMean(CLICK), ALL_EARLIER
        ),
        "install_prior_mean": HistoryEncoding(
            "install_ce_{}", HIGH_CARDINALITY_COLUMNS, PriorMean(INSTALL), ALL_EARLIER
        ),
    }


HISTORY = history_encodings()

# Maps each switch to the columns it adds. The measure switches come first and apply in this order: count ratios
# read raw values, and everything after recover_counts and log_counts reads the transformed values.
SWITCHES: dict[str, list[str]] = {
    "recent_days_only": [],
    "count_ratios": [COUNT_RATIO.format(name) for name in COUNT_RATIO_DIVISORS],
    "missing_flags": [f"{name}_is_null" for name in NULL_FLAG_COLUMNS],
    "recover_counts": [],
    "log_counts": [],
    **{switch: [output] for switch, (output, _, _) in RATIOS.items()},
    "decile_bins": [BIN_OUTPUT],
    **{
        switch: encoding.outputs
        for switch, encoding in HISTORY.items()
        if not encoding.statistic.label
    },
    "frequencies": [FREQUENCY.format(name) for name in COUNT_ENCODED_COLUMNS],
    **{
        switch: [output.format(name) for output in CROSS_OUTPUTS]
        for switch, name in CROSS_SWITCHES.items()
    },
    **{switch: [output] for switch, (output, _) in DAILY_MEANS.items()},
    **{
        switch: encoding.outputs
        for switch, encoding in HISTORY.items()
        if encoding.statistic.label
    },
    **{
        switch: [output.format(name) for name in HIGH_CARDINALITY_COLUMNS]
        for switch, (output, _) in OUT_OF_FOLD.items()
    },
    "running_counts": [RUNNING_COUNT.format(name) for name in HIGH_CARDINALITY_COLUMNS],
    "running_mean": [RUNNING_MEAN],
    **{switch: [output] for switch, output in CALENDAR.items()},
    "fill_missing": [],
    "drop_redundant": [],
    "recency_weights": [],
    "save_splits": [],
}


@dataclass(frozen=True)
class Recipe:
    """A named set of feature switches. ``excluded`` columns still feed other features but are not model inputs."""

    name: str
    switches: tuple[str, ...] = ()
    excluded: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ("f_3",)
    smoothing: float = 0.1
    valid_day: int = VALID_DAY
    first_recent_day: int = FIRST_RECENT_DAY

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.switches) - SWITCHES.keys()):
            raise ValueError(
                f"Unknown switches {unknown}; choose from {list(SWITCHES)}"
            )
        known_columns = {
            *CATEGORICAL_COLUMNS,
            *NUMERIC_COLUMNS,
            *(name for outputs in SWITCHES.values() for name in outputs),
        }
        if unknown := sorted({*self.excluded, *self.categorical} - known_columns):
            raise ValueError(f"Unknown columns {unknown}")
        object.__setattr__(
            self,
            "switches",
            tuple(switch for switch in SWITCHES if switch in self.switches),
        )
        object.__setattr__(self, "excluded", tuple(self.excluded))
        object.__setattr__(self, "categorical", tuple(self.categorical))

    def __contains__(self, switch: str) -> bool:
        return switch in self.switches

    @property
    def inputs(self) -> list[str]:
        """The model's input columns in order: raw columns first, then each switch's outputs."""
        dropped = {*self.excluded, *(REDUNDANT if "drop_redundant" in self else ())}
        derived = (name for switch in self.switches for name in SWITCHES[switch])
        return [
            name
            for name in (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, *derived)
            if name not in dropped
        ]

    @property
    def history(self) -> dict[str, HistoryEncoding]:
        """The enabled point-in-time encodings, keyed by switch."""
        encodings = history_encodings(self.smoothing, self.valid_day)
        return {
            switch: encoding for switch, encoding in encodings.items() if switch in self
        }

    @property
    def crosses(self) -> dict[str, tuple[str, ...]]:
        """The enabled feature crosses."""
        return {name: CROSSES[name] for name in self.chosen(CROSS_SWITCHES)}

    @property
    def counted(self) -> list[str]:
        """The columns whose frequency encoding is a model input."""
        inputs = self.inputs
        return [
            name for name in COUNT_ENCODED_COLUMNS if FREQUENCY.format(name) in inputs
        ]

    def chosen(self, family: Mapping[str, Definition]) -> list[Definition]:
        """Return the definitions in ``family`` whose switch is enabled."""
        return [definition for switch, definition in family.items() if switch in self]

    def with_switches(self, name: str, switches: Iterable[str]) -> Recipe:
        return replace(self, name=name, switches=(*self.switches, *switches))


# The standard recipe's feature families, in the order that forward selection evaluates them.
STANDARD_FAMILIES = {
    "ratio": ("ratio_f_56",),
    "shares": ("share_trailing_week",),
    "frequencies": ("frequencies",),
    "crosses": tuple(f"cross_{name}" for name in MAIN_CROSSES),
    "daily_means": ("daily_mean_all_earlier", "daily_mean_last_week"),
    "prior_means": ("click_prior_mean", "install_prior_mean"),
    "week": ("week",),
}

RAW = Recipe("raw")
# The excluded columns are constant or drift from day to day.
BASE = Recipe(
    "base",
    ("recover_counts",),
    excluded=field_names(4, 7, 9, 11, 12, 43, 51, 58, 59, *range(64, 71)),
)
STANDARD = BASE.with_switches(
    "standard", (switch for family in STANDARD_FAMILIES.values() for switch in family)
)
RECENT = STANDARD.with_switches("recent", ["recent_days_only"])
WEIGHTED = STANDARD.with_switches("weighted", ["recency_weights"])
EVERYTHING = Recipe("everything", tuple(SWITCHES))
# Only the frequency, weekly share and install rate of the high-cardinality columns.
LARGE_ENCODINGS = Recipe(
    "large_encodings",
    ("frequencies", "share_trailing_week", "install_prior_mean"),
    (
        *CATEGORICAL_COLUMNS,
        *NUMERIC_COLUMNS,
        *(
            FREQUENCY.format(name)
            for name in COUNT_ENCODED_COLUMNS
            if name not in HIGH_CARDINALITY_COLUMNS
        ),
    ),
)

RECIPES = {
    recipe.name: recipe
    for recipe in (RAW, BASE, STANDARD, RECENT, WEIGHTED, EVERYTHING, LARGE_ENCODINGS)
}


def resolve_recipe(recipe: Recipe | str | Mapping[str, Any]) -> Recipe:
    """Return a ``Recipe`` from an instance, a built-in recipe name, or the fields saved by an earlier run."""
    if isinstance(recipe, Recipe):
        return recipe
    if isinstance(recipe, Mapping):
        return Recipe(**recipe)
    if recipe not in RECIPES:
        raise ValueError(f"Unknown recipe {recipe!r}; choose from {list(RECIPES)}")
    return RECIPES[recipe]
