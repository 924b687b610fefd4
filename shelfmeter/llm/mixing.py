"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that meet each source's target word count, those closest in relative entropy to sampling
every document once are `min(max_copies, exp(tilt * size))`, with one exponential tilt parameter per source. The
tilts minimize the convex dual of that problem and are found with Newton's method. The rates are then rounded to
integer copy counts in a way that keeps the word counts on target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.llm.rows import unnest_columns, nest_columns
from shelfmeter.llm.tables import MaterializedTable, lookup_join, store
from shelfmeter.llm.words import WORD_PATTERN
from shelfmeter.operators.ordering import with_row_index

WeightFunction = Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 100
_RELATIVE_TOLERANCE = 1e-6
_PRIORITY_BANDS = 1 << 14


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. `weigh` adds a `weight` to a table of distinct `source` values; see `cyclic_weights`.

    The word budget is `volume` times the corpus word count, allocated to sources by weight. No document is sampled
    more than `max_copies` times, so each target is capped at that multiple of its source's word count and the
    excess is redistributed. Sources with a missing or non-positive weight are not sampled. `seed` seeds the rounding.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "the volume must not be negative, and max_copies must be at least 1"
            )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_index(sources, [F.col("source").asc_nulls_last()], "place")
        weight = F.lit([float(value) for value in cycle])[
            (F.col("place") % len(cycle)).cast("int")
        ]
        return ranked.select("source", weight.alias("weight"))

    return assign_weights


def weights_from_table(weights: DataFrame) -> WeightFunction:
    """Read weights from a table of `source` and `weight`, summing the weights of duplicate sources."""
    return lambda _: weights.groupBy("source").agg(F.sum("weight").alias("weight"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each row of `docs` (`doc_id`, `source`, `text`).

    The output columns are `doc_id`, `size` (word count, split on ASCII whitespace), the source's `source_size` and
    `target`, `taken` (sampled words), `source`, the balanced sampling `rate`, and `copies` (that rate rounded up
    or down). A source's sampled word count differs from its target by at most half the size of one document. The
    result depends only on the input rows and the config.

    Null is a valid source. Null texts and texts with no words have size 0 and are never sampled. Texts are never
    truncated. Rows with the same id, source and text are rounded together, as if they were one document; null ids
    are allowed. Empty input returns no rows. Other columns are ignored.
    """
    doc_sizes = store(docs.select("doc_id", *_sampling_columns(config)))
    plan = _with_copies(
        doc_sizes.rows, _solve_sampling_params(doc_sizes, config), config
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        _source_from_key(),
        "rate",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of `docs` by its `copies` count from `plan_mix`, preserving all columns."""
    source_params = _solve_sampling_params(
        store(docs.select(*_sampling_columns(config))), config
    )
    plan = _with_copies(
        nest_columns(docs, *_sampling_columns(config)), source_params, config
    )
    return unnest_columns(
        plan.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _source_join_key() -> Column:
    """Encode `source` as a non-null string join key, so that equi-joins also match null sources."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _source_from_key() -> Column:
    return F.when(F.col("key") != "", F.substr("key", F.lit(2))).alias("source")


def _sampling_columns(config: MixConfig) -> list[Column]:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return [_source_join_key(), word_count.alias("size"), uniform_draw.alias("draw")]


def _sampling_rate(config: MixConfig) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(config.max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _rounding_priority(rate: Column) -> Column:
    """Return a priority from 0 to 1 for rounding the rate up (lowest first), or null for an integer rate.

    Uses Pareto order sampling (Rosén, 1997): the probability of rounding up approximates the rate's fractional part.
    """
    fraction = rate - F.floor(rate)
    numerator = F.col("draw") * (1 - fraction)
    return F.when(
        fraction > 0, numerator / (numerator + (1 - F.col("draw")) * fraction)
    )


def _with_copies(
    doc_sizes: DataFrame, source_params: MaterializedTable, config: MixConfig
) -> DataFrame:
    rates = lookup_join(doc_sizes, source_params, ["key"]).withColumn(
        "rate", _sampling_rate(config)
    )
    should_round_up = F.coalesce(
        _rounding_priority(F.col("rate")) <= F.col("cutoff"), F.lit(False)
    )
    return rates.withColumn(
        "copies", F.floor("rate").cast("int") + should_round_up.cast("int")
    )


def _solve_sampling_params(
    doc_sizes: MaterializedTable, config: MixConfig
) -> MaterializedTable:
    """Return one row per source with its `source_size`, `target`, `tilt` and `cutoff` priority for rounding up."""
    histogram = doc_sizes.store_beside(
        doc_sizes.rows.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    totals = histogram.store_beside(
        histogram.rows.groupBy("key").agg(F.sum("words").alias("source_size"))
    )
    tilts = _solve_tilts(histogram, _allocate_targets(totals, config), config)
    return tilts.store_beside(
        tilts.rows.join(_find_rounding_cutoffs(doc_sizes, tilts, config), "key", "left")
    )


def _allocate_targets(totals: MaterializedTable, config: MixConfig) -> DataFrame:
    """Allocate word targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weights = config.weigh(totals.rows.select(_source_from_key())).select(
        _source_join_key(), F.col("weight").cast("double")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * config.max_copies
    sources = totals.store_beside(totals.rows.join(weights, "key", "left")).rows
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining_words = config.volume * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_scale = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.select(
                "key",
                "source_size",
                F.least(weight * scale, cap.cast("double")).alias("target"),
            )
        scale = next_scale


def _solve_tilts(
    histogram: MaterializedTable, sources: DataFrame, config: MixConfig
) -> MaterializedTable:
    """Solve for all source tilts at once with Newton's method, aggregating the size histogram once per step.

    The gradient of the dual is the expected sampled word count minus the target. Steps use the logarithm of that
    count, which is nearly linear. A step that would leave the bracketing interval falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    target_ratio = F.try_divide("target", "source_size")
    initial_tilt = (
        F.when(target <= 0, -math.inf)
        .when(target_ratio >= config.max_copies, math.inf)
        .otherwise(0.0)
    )
    bracket = {
        "low": F.least(F.log(target_ratio), F.lit(0.0)) - 1,
        "high": F.lit(math.log(config.max_copies)),
    }
    sources = sources.withColumns(
        {"tilt": initial_tilt, **bracket, "solved": initial_tilt != 0}
    )

    rate = _sampling_rate(config)
    expected_words = F.sum(F.col("words") * rate).alias("taken")
    is_uncapped = tilt * F.col("size") <= math.log(config.max_copies)
    slope = F.sum(F.when(is_uncapped, F.col("words") * rate * F.col("size"))).alias(
        "slope"
    )
    converged = F.col("solved") | (
        F.abs(F.col("taken") - target) <= _RELATIVE_TOLERANCE * target
    )
    low = F.when(F.col("taken") < target, tilt).otherwise(F.col("low"))
    high = F.when(F.col("taken") > target, tilt).otherwise(F.col("high"))
    newton = tilt + F.try_divide(
        F.log(F.try_divide(target, "taken")) * F.col("taken"), "slope"
    )
    next_tilt = (
        F.when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(_MAX_NEWTON_STEPS):
        state = histogram.store_beside(sources, unsolved=F.count_if(~F.col("solved")))
        if not state.figures["unsolved"]:
            return state
        sums = (
            lookup_join(histogram.rows, state, ["key"])
            .groupBy(*sources.columns)
            .agg(expected_words, slope)
        )
        sources = sums.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
        ).select(sources.columns)
    raise ArithmeticError(f"the rates did not settle in {_MAX_NEWTON_STEPS} steps")


def _find_rounding_cutoffs(
    doc_sizes: MaterializedTable, sources: MaterializedTable, config: MixConfig
) -> DataFrame:
    """Find the priority cutoff for rounding up that brings each source's word count closest to its target.

    Word counts are first aggregated by priority band. Only the band in which a source reaches its target is then
    sorted, so no task processes more than a small fraction of a large source.
    """
    rates = lookup_join(doc_sizes.rows, sources, ["key"]).withColumn(
        "rate", _sampling_rate(config)
    )
    rates = rates.withColumn("priority", _rounding_priority(F.col("rate")))
    rates = rates.withColumn("band", F.floor(F.col("priority") * _PRIORITY_BANDS))
    aggregates = F.sum(F.floor("rate") * F.col("size")).alias("certain"), F.sum(
        "size"
    ).alias("words")
    source_window = Window.partitionBy("key")
    preceding_words = F.sum("words").over(
        source_window.orderBy(F.col("band").asc_nulls_last())
    ) - F.col("words")
    shortfall = F.col("target") - F.sum("certain").over(source_window) - preceding_words
    bands = (
        rates.groupBy("key", "target", "band")
        .agg(*aggregates)
        .withColumn("missing", shortfall)
    )
    candidate_bands = bands.filter(
        F.col("band").isNotNull() & (F.col("missing") > 0)
    ).groupBy("key")
    cutoff_bands = sources.store_beside(
        candidate_bands.agg(
            F.max("band").alias("band"), F.min("missing").alias("missing")
        )
    )

    cutoff_band_docs = lookup_join(
        rates.filter(F.col("band").isNotNull()), cutoff_bands, ["key", "band"]
    )
    priority_totals = cutoff_band_docs.groupBy(
        "key", "band", "missing", "priority"
    ).agg(F.sum("size").alias("words"))
    reduces_error = F.sum("words").over(source_window.orderBy("priority")) - F.col(
        "words"
    ) / 2 <= F.col("missing")
    below_band_start = F.col("band") / _PRIORITY_BANDS * (1 - 2.0**-52)
    cutoff = F.when(reduces_error, F.col("priority")).otherwise(below_band_start)
    return (
        priority_totals.withColumn("cutoff", cutoff)
        .groupBy("key")
        .agg(F.max("cutoff").alias("cutoff"))
    )
