"""Aggregate expressions with exact or bounded-error semantics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.sources.staging import materialize

# Rank error of the sketch-based quantiles: at most ceil(n / APPROX_ACCURACY).
APPROX_ACCURACY = 10000

#: Parts in which the distinct values of a whole table are ranked.
RANK_PARTS = 200


def approx_quantile(col: str, p: float) -> Column:
    """A data value whose rank is within ceil(n / 10000) of the exact one.

    A fixed-size sketch per group, for histories too large for exact counts.
    """
    return F.percentile_approx(F.col(col), p, APPROX_ACCURACY)


def round_half_up(col: Column, digits: int) -> Column:
    """Decimal rounding with halves away from zero (Spark's `round`)."""
    return F.round(col, digits)


def regression_metrics(actual: str, predicted: str) -> dict[str, Column]:
    """MAE, RMSE, R2 and the two tolerance shares over the rows in scope.

    r2 = 1 - mean squared error / population variance of the actuals. Within
    10%: |error| / actual <= 0.10, so a negative actual always counts and a
    zero actual never does.
    """
    err = F.col(predicted) - F.col(actual)
    abs_err = F.abs(err)
    mse = F.avg(err * err)
    rel = F.try_divide(abs_err, F.col(actual))
    return {
        "test_rows": F.count(F.lit(1)),
        "mae": F.avg(abs_err),
        "rmse": F.sqrt(mse),
        "r2": F.lit(1.0) - F.try_divide(mse, F.var_pop(F.col(actual))),
        "pct_within_2usd": F.avg(F.when(abs_err <= 2.0, 1.0).otherwise(0.0)) * 100,
        "pct_within_10pct": F.avg(F.when(rel <= 0.10, 1.0).otherwise(0.0)) * 100,
    }


def value_counts(
    df: DataFrame, keys: list[str], values: dict[str, Column], row_count: bool = False
) -> DataFrame:
    """Rows counted per (group keys, measure `_m`, value `_v`) as `_c`.

    The first stage of `exact_quantiles`, useful on its own because counts
    roll up: summing `_c` over coarser keys gives the counts of a coarser
    grouping without reading the rows again. Counting combines map-side and
    shuffles on the value too, so a group holding a third of all rows is
    spread over many tasks. With `row_count`, a measure `__rows` counts rows.
    """
    items = [F.struct(F.lit(name).alias("_m"), col.cast("double").alias("_v")) for name, col in values.items()]
    if row_count:
        items.append(F.struct(F.lit("__rows").alias("_m"), F.lit(0.0).alias("_v")))
    long = (
        df.select(*keys, F.explode(F.array(*items)).alias("_mv"))
        .select(*keys, F.col("_mv._m").alias("_m"), F.col("_mv._v").alias("_v"))
        .filter(F.col("_v").isNotNull())
    )
    return long.groupBy(*keys, "_m", "_v").agg(F.count(F.lit(1)).alias("_c"))


def rollup_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Value counts re-aggregated to the given (coarser) keys."""
    return counts.groupBy(*keys, "_m", "_v").agg(F.sum("_c").alias("_c"))


def _rank_in_parts(counts: DataFrame) -> DataFrame:
    """Value counts of a whole table with `_cum`, the rows up to each value, and `_n`, all rows.

    Sketched bounds cut the values of each measure into parts of about as many
    distinct ones. Rows are first counted in each part, then values are ranked
    within theirs, so no task holds them all. The bounds only set the sizes of the
    parts: the ranks are exact. NaN falls into the last part.
    """
    counts = materialize(counts)
    steps = F.array(*(F.lit(i / RANK_PARTS) for i in range(1, RANK_PARTS)))
    bounds = counts.filter(~F.isnan("_v")).groupBy("_m").agg(F.percentile_approx("_v", steps, APPROX_ACCURACY).alias("_bounds"))
    part = F.coalesce(F.size(F.filter("_bounds", lambda bound: bound < F.col("_v"))), F.lit(0))
    parted = counts.join(F.broadcast(bounds), "_m", "left").withColumn("_part", part).drop("_bounds")
    measure = Window.partitionBy("_m")
    sizes = parted.groupBy("_m", "_part").agg(F.sum("_c").alias("_size")).select(
        "_m", "_part", (F.sum("_size").over(measure.orderBy("_part")) - F.col("_size")).alias("_below"), F.sum("_size").over(measure).alias("_n")
    )
    within = F.sum("_c").over(Window.partitionBy("_m", "_part").orderBy("_v"))
    return parted.join(F.broadcast(sizes), ["_m", "_part"]).withColumn("_cum", F.col("_below") + within)


def rank_quantiles(
    counts: DataFrame,
    keys: list[str],
    names: list[str],
    quantiles: dict[str, int | str],
    row_count: str | None = None,
) -> DataFrame:
    """Quantiles from value counts: keys, `<measure>_<suffix>`, `<measure>_n`,
    and `row_count` when named (counts made with `row_count=True`).

    Each group's distinct values, never its rows, are ranked by a running
    sum; NaN ranks above every number.
    """
    if keys:
        # One exchange on the group keys serves both the ranking window and
        # the final per-group pivot; it moves distinct values, not rows.
        group = Window.partitionBy(*keys, "_m")
        ranked = counts.repartition(*keys).withColumns(
            {
                "_cum": F.sum("_c").over(group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                "_n": F.sum("_c").over(group),
            }
        )
    else:
        ranked = _rank_in_parts(counts)

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_cum") >= rank, F.col("_v")))

    aggs = [F.max("_n").alias("_n")]
    for suffix, spec in quantiles.items():
        if spec == "median":
            lo = value_at_rank(F.expr("(_n + 1) div 2"))
            hi = value_at_rank(F.expr("(_n + 2) div 2"))
            aggs.append(((lo + hi) / 2).alias(f"_q_{suffix}"))
        else:
            aggs.append(value_at_rank(F.expr(f"(_n * {int(spec)} + 99) div 100")).alias(f"_q_{suffix}"))
    per_measure = ranked.groupBy(*keys, "_m").agg(*aggs)
    wide = []
    for name in names:
        wide.append(F.coalesce(F.max(F.when(F.col("_m") == name, F.col("_n"))), F.lit(0)).alias(f"{name}_n"))
        for suffix in quantiles:
            wide.append(F.max(F.when(F.col("_m") == name, F.col(f"_q_{suffix}"))).alias(f"{name}_{suffix}"))
    if row_count:
        wide.append(F.coalesce(F.max(F.when(F.col("_m") == "__rows", F.col("_n"))), F.lit(0)).alias(row_count))
    if keys:
        return per_measure.groupBy(*keys).agg(*wide)
    return per_measure.agg(*wide)


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    values: dict[str, Column],
    quantiles: dict[str, int | str],
    row_count: str | None = None,
) -> DataFrame:
    """Exact quantiles of several measures per group, built to survive hot groups.

    `quantiles` maps an output suffix to an integer percent X (the smallest
    value v with at least X% of the group's non-null values <= v) or to
    "median" (the mean of the two middle values for an even count). The
    result has the keys, one column `<measure>_<suffix>` per pair, the
    non-null count `<measure>_n`, and `row_count` (rows per group) when named.

    Two stages instead of one group-wide buffer: `value_counts`, which
    spreads a hot group over many tasks, then `rank_quantiles` over each
    group's distinct values. Nulls are ignored.
    """
    counts = value_counts(df, keys, values, row_count=bool(row_count))
    return rank_quantiles(counts, keys, list(values), quantiles, row_count)
