"""Feature job: build one wide table of model inputs from impressions and a recipe.

Feature families are fitted in parallel. Features that need a join are computed on narrow side tables, which are
joined to each other by id first, so the wide table is shuffled at most once regardless of lookup size. Broadcast
lookups share one side table and are applied after its shuffle, so only their join keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from daymark.functions.calendar import cycle_phase, recency_weight, week_index, weekday
from daymark.functions.numeric import bin_index, log_scale, smoothed_ratio
from daymark.functions.statistics import TargetMean
from daymark.layout import (
    COUNTS,
    DAY,
    FIRST_DAY,
    ID,
    LABELLED_SCHEMA,
    LABELS,
    HIGH_CARDINALITY_COLUMNS,
    SPLIT,
    UNLABELLED_SCHEMA,
    WEEKDAY_CODED,
    WEEKDAY_CYCLE,
)
from daymark.models.matrix import WEIGHT
from daymark.operators.columns import (
    add_columns,
    fill_missing,
    flag_missing,
    filter_day_range,
    union_all,
)
from daymark.operators.crosses import decode_crosses, fit_crosses
from daymark.operators.encoders import encode_out_of_fold, fit_counts
from daymark.operators.folds import (
    is_labelled,
    is_train,
    split_by_time,
    assign_stratified_folds,
)
from daymark.operators.history import (
    encode_history,
    get_source_columns,
    fit_period_means,
    build_history_lookup,
    aggregate_history,
)
from daymark.operators.lookup import Lookup, attach, join_complete_side_tables, look_up
from daymark.operators.quantiles import fit_edges
from daymark.operators.running import add_running_counts, add_running_mean
from daymark.operators.units import Units, add_count_ratios, fit_units, recover_counts
from daymark.plans import recipes
from daymark.plans.recipes import MAIN_COUNT, Recipe
from daymark.runtime import (
    default_setting,
    run_in_parallel,
    materialize,
    configure_codegen_limit,
)
from daymark.sources.fingerprints import content_fingerprint, fingerprint
from daymark.sources.impressions import conform_to_schema
from daymark.sources.tables import Table

DECILES = 10
ENCODER_FOLDS = 5
FOLD_SEED = 42

# Side tables to join on the row key, and lookups small enough to apply without a shuffle.
FeatureFamily = list[DataFrame | Lookup]


class FeatureBuilder:
    """Fits a recipe on the labelled rows and builds model inputs for the labelled and test rows.

    If ``side_tables_dir`` is set, the share families are cached there and reused while their inputs and
    parameters are unchanged. ``row_key`` must be unique across both tables. If ``only_day`` is set, the recipe is
    fitted as usual, but inputs are built only for that day's rows.
    """

    def __init__(
        self,
        labelled: DataFrame,
        test: DataFrame | None,
        recipe: Recipe,
        side_tables_dir: str | None = None,
        row_key: Sequence[str] = (ID,),
        only_day: int | None = None,
    ) -> None:
        labelled = conform_to_schema(labelled, LABELLED_SCHEMA)
        test = None if test is None else conform_to_schema(test, UNLABELLED_SCHEMA)
        if "recent_days_only" in recipe:
            labelled = filter_day_range(
                labelled, DAY, recipe.first_recent_day, recipe.valid_day
            )
        self.spark = labelled.sparkSession
        configure_codegen_limit(self.spark)
        self.recipe = recipe
        self.side_tables = side_tables_dir
        self.row_key = list(row_key)
        self.only_day = only_day
        self.labelled = labelled
        self.train = labelled.filter(col(DAY) != recipe.valid_day)
        self.rows = split_by_time(labelled, DAY, recipe.valid_day, test)

    def build(self) -> DataFrame:
        """Return each row's id, day, split, labels and model inputs, plus its weight if the recipe enables one."""
        family_builders = [
            self._history_families,
            self._frequency_family,
            self._cross_family,
            self._running_count_family,
            *(
                partial(self._out_of_fold_family, switch)
                for switch in recipes.OUT_OF_FOLD
            ),
        ]
        families = run_in_parallel(self.spark, [self._daily_means, *family_builders])
        # The running mean reads the transformed measures, which depend on the units fitted above.
        parts = [
            part
            for family in (*families, self._running_mean_family())
            for part in family
        ]
        side_dfs = [part for part in parts if isinstance(part, DataFrame)]
        small_lookups = [
            part.by_inlining() for part in parts if isinstance(part, Lookup)
        ]
        side_dfs = [
            *self._broadcast_side(
                [broadcast for _, broadcast in small_lookups if broadcast.probes]
            ),
            *side_dfs,
        ]
        df = join_complete_side_tables(self._wanted(self.rows), side_dfs, self.row_key)
        # Apply these after the join; otherwise Spark fuses them with the wide scan into code several times slower.
        df = transform_measures(df, self.recipe, self.units, self.edges)
        df = reduce(
            attach, (inlined for inlined, _ in small_lookups if inlined.probes), df
        )
        if crosses := self.recipe.crosses:
            df = decode_crosses(df, crosses, DAY, recipes.CROSS_OUTPUTS, self.first_day)
        features_df = finalize_inputs(df, self.recipe).select(
            ID, DAY, SPLIT, *LABELS, *self.recipe.inputs
        )
        if "recency_weights" in self.recipe:
            return features_df.withColumn(
                WEIGHT, when(is_train(), recency_weight(col(DAY), FIRST_DAY))
            )
        return features_df

    @cached_property
    def units(self) -> Units:
        return (
            fit_units(self.train, COUNTS)
            if "recover_counts" in self.recipe or "count_ratios" in self.recipe
            else {}
        )

    @cached_property
    def edges(self) -> list[float | None]:
        return (
            fit_edges(self.train, recipes.BINNED_COLUMN, DECILES)
            if "decile_bins" in self.recipe
            else []
        )

    @cached_property
    def measured(self) -> DataFrame:
        return transform_measures(self.rows, self.recipe, self.units, self.edges)

    @cached_property
    def frequencies(self) -> Lookup:
        return fit_counts(self.labelled, self.recipe.counted, recipes.FREQUENCY)

    @cached_property
    def vocabulary(self) -> Lookup:
        return fit_crosses(self.train, self.recipe.crosses, DAY, ID)

    @cached_property
    def first_day(self) -> int | None:
        return self.train.agg(F.min(DAY)).first()[0]

    def _wanted(self, rows: DataFrame) -> DataFrame:
        return rows if self.only_day is None else rows.filter(col(DAY) == self.only_day)

    def _narrow(self, rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*dict.fromkeys([*self.row_key, DAY, SPLIT, *columns]))

    def _side(self, encoded_df: DataFrame, *switches: str) -> DataFrame:
        """Select the row key and the switches' output columns that are present in ``encoded_df``."""
        outputs = (
            name
            for switch in switches
            for name in recipes.SWITCHES[switch]
            if name in encoded_df.columns
        )
        return encoded_df.select(*self.row_key, *outputs)

    def _probed(self, rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
        columns = (
            name
            for lookup in lookups
            for probe in lookup.probes
            for name in probe.columns
        )
        return rows.select(*dict.fromkeys([*self.row_key, *columns]))

    def _broadcast_side(self, lookups: Sequence[Lookup]) -> list[DataFrame]:
        """Apply the lookups to a narrow side table, since even a broadcast join copies every input row."""
        if not lookups:
            return []
        encoded_df = reduce(
            attach,
            lookups,
            self._probed(self._wanted(self.rows), lookups).repartition(*self.row_key),
        )
        return [
            encoded_df.select(
                *self.row_key, *(name for lookup in lookups for name in lookup.outputs)
            )
        ]

    def _looked_up(self, lookup: Lookup) -> FeatureFamily:
        small, large = lookup.divided()
        return (
            [small, look_up(self._wanted(self.rows), large, self.row_key)]
            if large.probes
            else [small]
        )

    def _daily_means(self) -> FeatureFamily:
        """Fit the daily means as a lookup, since one value per day does not justify a side table."""
        df = self.measured
        windows = dict(self.recipe.chosen(recipes.DAILY_MEANS))
        return (
            [fit_period_means(df, MAIN_COUNT, windows, DAY, is_labelled())]
            if windows
            else []
        )

    def _running_mean_family(self) -> list[DataFrame]:
        if "running_mean" not in self.recipe:
            return []
        keys = recipes.RUNNING_MEAN_KEYS
        output = recipes.RUNNING_MEAN
        df = self._narrow(self.measured, MAIN_COUNT, *keys)
        return [
            self._side(
                add_running_mean(df, keys, MAIN_COUNT, output, DAY, ID, is_train()),
                "running_mean",
            )
        ]

    def _history_families(self) -> FeatureFamily:
        """Read families whose cached side tables are up to date, and compute the rest from a single aggregation."""
        encodings = self.recipe.history
        fingerprints = self._side_table_fingerprints()
        tables = {
            switch: Table(self.spark, f"{self.side_tables}/{switch}")
            for switch in fingerprints
        }
        stale = [
            switch
            for switch, table in tables.items()
            if not table.holds(fingerprints[switch])
        ]
        uncached = [switch for switch in encodings if switch not in tables]

        side_dfs = [
            table.read() for switch, table in tables.items() if switch not in stale
        ]
        if not (to_compute := [encodings[switch] for switch in (*stale, *uncached)]):
            return side_dfs
        df = self._narrow(self.rows, *LABELS, *get_source_columns(to_compute))
        daily_stats = aggregate_history(df, to_compute, DAY, is_labelled())
        lookup = build_history_lookup(
            daily_stats, to_compute, None if stale else self.only_day
        )
        if not stale:
            return [*side_dfs, *self._looked_up(lookup)]

        deferred_lookup = lookup.divided()[0].without(
            [name for switch in stale for name in recipes.SWITCHES[switch]]
        )
        eager_lookup = lookup.without(deferred_lookup.outputs)
        keys_df = self._probed(df, [eager_lookup])
        encoded_df = materialize(
            self._side(
                encode_history(keys_df, to_compute, DAY, fitted=eager_lookup),
                *stale,
                *uncached,
            )
        )
        for switch in stale:
            tables[switch].cached(
                fingerprints[switch], partial(self._side, encoded_df, switch)
            )
        return [*side_dfs, encoded_df, deferred_lookup]

    def _side_table_fingerprints(self) -> dict[str, str]:
        """Return the expected side table fingerprint for each family that is cached between runs."""
        switches = [
            switch for switch in recipes.STORED_FAMILIES if switch in self.recipe
        ]
        if not (self.side_tables and switches):
            return {}
        input_hash = content_fingerprint(
            self._narrow(self.rows, *HIGH_CARDINALITY_COLUMNS)
        )
        return {
            switch: fingerprint(input_hash, self.row_key, self.recipe.history[switch])
            for switch in switches
        }

    def _frequency_family(self) -> FeatureFamily:
        return self._looked_up(self.frequencies) if self.recipe.counted else []

    def _cross_family(self) -> FeatureFamily:
        return self._looked_up(self.vocabulary) if self.recipe.crosses else []

    def _running_count_family(self) -> list[DataFrame]:
        if "running_counts" not in self.recipe:
            return []
        df = self._narrow(self.rows, *HIGH_CARDINALITY_COLUMNS)
        counts_df = add_running_counts(
            df, HIGH_CARDINALITY_COLUMNS, recipes.RUNNING_COUNT, DAY, ID, is_train()
        )
        return [self._side(counts_df, "running_counts")]

    def _out_of_fold_family(self, switch: str) -> list[DataFrame]:
        if switch not in self.recipe:
            return []
        output, label = recipes.OUT_OF_FOLD[switch]
        df = self._narrow(self.rows, label, *HIGH_CARDINALITY_COLUMNS)
        encoded_df = encode_target_out_of_fold(
            df, TargetMean(label, self.recipe.smoothing), output, "_encoder_fold"
        )
        return [self._side(encoded_df, switch)]


def encode_target_out_of_fold(
    rows: DataFrame, statistic: TargetMean, output: str, fold: str
) -> DataFrame:
    """Assign train rows to label-stratified folds and target-encode the high-cardinality columns out of fold."""
    train_df = assign_stratified_folds(
        rows.filter(is_train()), statistic.label, ID, ENCODER_FOLDS, FOLD_SEED, fold
    )
    combined_df = union_all([materialize(train_df), rows.filter(~is_train())])
    return encode_out_of_fold(
        combined_df, HIGH_CARDINALITY_COLUMNS, {output: statistic}, fold
    )


def transform_measures(
    rows: DataFrame, recipe: Recipe, units: Units, bin_edges: Sequence[float | None]
) -> DataFrame:
    """Apply the recipe's measure transforms in a fixed order; each step reads the previous step's output."""
    if "count_ratios" in recipe:
        rows = add_count_ratios(
            rows, MAIN_COUNT, recipes.COUNT_RATIO_DIVISORS, recipes.COUNT_RATIO, units
        )
    if "missing_flags" in recipe:
        rows = flag_missing(rows, recipes.NULL_FLAG_COLUMNS)
    if "recover_counts" in recipe:
        rows = recover_counts(rows, units)
    if "log_counts" in recipe:
        rows = rows.withColumns({name: log_scale(name) for name in COUNTS})
    new_columns = {
        output: smoothed_ratio(col(num), col(denom))
        for output, num, denom in recipe.chosen(recipes.RATIOS)
    }
    if "decile_bins" in recipe:
        new_columns[recipes.BIN_OUTPUT] = bin_index(
            col(recipes.BINNED_COLUMN), bin_edges
        )
    return add_columns(rows, new_columns)


def add_calendar_features(
    rows: DataFrame, outputs: Sequence[str], strict: bool = False
) -> DataFrame:
    """Add the requested calendar features. If ``strict``, fail the job when a code does not match its weekday."""
    day = col(DAY)
    features = (
        week_index(day),
        weekday(day),
        cycle_phase(col(WEEKDAY_CODED), day, WEEKDAY_CYCLE, strict),
    )
    features_by_name = dict(zip(recipes.CALENDAR.values(), features))
    return add_columns(rows, {name: features_by_name[name] for name in outputs})


def finalize_inputs(rows: DataFrame, recipe: Recipe) -> DataFrame:
    """Add calendar features and fill missing values, if enabled. Must run after all other features are added."""
    rows = add_calendar_features(rows, recipe.chosen(recipes.CALENDAR))
    return fill_missing(rows, recipe.inputs) if "fill_missing" in recipe else rows


def save_splits(rows: DataFrame, path: str, inputs: Sequence[str] = ()) -> Table:
    """Write the train, valid and test rows in one pass, partitioned by split, overwriting earlier output.

    ``Table.read(["valid"])`` reads a single split. The table's metadata note lists the model ``inputs`` in order.
    """
    table = Table(rows.sparkSession, path)
    # Allow more concurrent file writers than there are splits; otherwise each task sorts its rows by split first.
    with default_setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4"
    ):
        table.write(rows, SPLIT, {"inputs": list(inputs)})
    return table


def build_feature_tables(
    labelled: DataFrame, test: DataFrame | None, recipe: Recipe | str, output: str
) -> Table:
    """Build a recipe's inputs and save them by split in ``<output>/features``, with side tables alongside."""
    recipe = recipes.resolve_recipe(recipe)
    features_df = FeatureBuilder(
        labelled, test, recipe, f"{output}/side_tables"
    ).build()
    return save_splits(features_df, f"{output}/features", recipe.inputs)
