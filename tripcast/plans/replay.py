"""How good quotes are in service: past trips priced with the distance that a quote
would have estimated for them, next to the distance they were metered with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import fares, linear, routes, zones
from tripcast.operators.profiling import fare_target
from tripcast.operators.quotes import MIN_FARE, estimate_distance
from tripcast.plans import batch
from tripcast.sources.landing import end_of_newest_month
from tripcast.sources.staging import materialize
from tripcast.sources.tables import TripTables


def replay(test: DataFrame, lookups: tuple, weights: dict[int, dict[str, float]]) -> DataFrame:
    """Errors of every model version on the `test` features by where the distance
    came from. All versions price each trip twice in one pass over the rows."""
    known = estimate_distance(test, *lookups)
    prices = {v: F.greatest(linear.linear_prediction(w), F.lit(MIN_FARE)) for v, w in sorted(weights.items())}
    keep = ["estimated_distance", "distance_source"]
    inputs = fares.model_inputs(known, keep)
    metered = inputs.withColumns({f"_metered_{v}": price for v, price in prices.items()})
    both = metered.withColumn("trip_distance", F.col("estimated_distance"))
    both = both.withColumns({f"_quoted_{v}": price for v, price in prices.items()})

    def errors(version: int) -> F.Column:
        quoted, own = (F.abs(F.col(f"_{kind}_{version}") - F.col(fares.TARGET)) for kind in ("quoted", "metered"))
        return F.struct(
            F.lit(version).cast("bigint").alias("model_version"),
            F.avg(quoted).alias("quoted_mae"),
            F.avg(own).alias("metered_mae"),
            (F.avg((quoted <= 2).cast("double")) * 100).alias("quoted_within_2usd_pct"),
        )

    by_source = both.groupBy("distance_source").agg(F.count("*").alias("trips"), F.array(*map(errors, prices)).alias("of"))
    return by_source.select("distance_source", "trips", F.inline("of")).select(
        "model_version", "distance_source", "trips", "quoted_mae", "metered_mae", "quoted_within_2usd_pct"
    )


def replay_trips_as_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the test month with every registered model. The lookups are built
    from the trips before it, so no test trip has a part in its own estimate."""
    t = TripTables(spark, tables_dir)
    rows = batch.trip_features(spark, tables_dir).withColumn(fares.TARGET, fare_target())
    split = materialize(fares.finite_rows(fares.holdout_split(rows, end_of_newest_month(t.trips()))))
    stats = routes.route_stats(split.filter("split = 'train'"), t.zones(), keep=materialize)
    lookups = *stats, zones.zone_flags(t.zones())
    return replay(split.filter("split = 'test'"), lookups, linear.load_weights(t.model_terms()))
