"""Batch jobs over a folder of raw tables: each function takes a Spark
session and the folder, reads what it needs, and returns a DataFrame.

They compose the operators exactly as a scheduled job would, from the raw
trip records up; nothing is precomputed or cached between them.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import cleaning, demand, drift, fares, features, linear, profiling, questions, quotes, routes, zones
from tripcast.sources import landing, schemas
from tripcast.sources.lake import deployment_lake
from tripcast.sources.staging import materialize
from tripcast.sources.tables import TripTables

def _tables(spark: SparkSession, tables_dir: str) -> TripTables:
    return TripTables(spark, tables_dir)


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with their 21 derived columns."""
    t = _tables(spark, tables_dir)
    return features.engineer_features(cleaning.clean_trips(t.trips()), t.zones())


# Cleaning and features ---------------------------------------------------


def clean_trips(spark, tables_dir):
    """Trip records that pass the cleaning conditions, unchanged."""
    return cleaning.clean_trips(_tables(spark, tables_dir).trips())


def month_cleaning_report(spark, tables_dir):
    """Rows before and after cleaning, and the share kept, per monthly file."""
    return cleaning.month_cleaning_report(_tables(spark, tables_dir).trips())


def feature_validation_report(spark, tables_dir):
    """Nulls and implausible values among the derived features; rows are never dropped."""
    return features.validate_features(trip_features(spark, tables_dir))


def zone_flags(spark, tables_dir):
    """Per zone id: Manhattan, airport and borough."""
    return zones.zone_flags(_tables(spark, tables_dir).zones())


# Route statistics ----------------------------------------------------------


def zone_pair_stats(spark, tables_dir):
    """Per directed zone pair: median distance, tolls and fare, trip count, reliability."""
    return routes.zone_pair_stats(trip_features(spark, tables_dir))


def zone_pair_stats_approx(spark, tables_dir):
    """Zone-pair statistics with sketch medians, for very long histories."""
    return routes.zone_pair_stats(trip_features(spark, tables_dir), exact=False)


def borough_pair_stats(spark, tables_dir):
    """Per borough pair: median distance and tolls, and trip count; the fallback for rare pairs."""
    return routes.borough_pair_stats(trip_features(spark, tables_dir), _tables(spark, tables_dir).zones())


def global_route_stats(spark, tables_dir):
    """Overall median distance and tolls; the last fallback for quotes."""
    return routes.global_route_stats(trip_features(spark, tables_dir))


# Profiles -------------------------------------------------------------------


def rows_by_month(spark, tables_dir):
    """Feature rows per processing month, in order, orphans first."""
    return profiling.rows_by_month(trip_features(spark, tables_dir))


def fare_target_summary(spark, tables_dir):
    """Count, extremes and percentiles of the fare without tip."""
    return profiling.fare_target_summary(trip_features(spark, tables_dir))


def fare_target_quantiles_approx(spark, tables_dir):
    """The same percentiles from a sketch with bounded rank error."""
    return profiling.fare_target_quantiles_approx(trip_features(spark, tables_dir))


def fare_target_histogram(spark, tables_dir):
    """Trips per five-dollar bucket of the fare without tip."""
    return profiling.fare_target_histogram(trip_features(spark, tables_dir))


def outlier_counts(spark, tables_dir):
    """Trips breaking each plausibility rule that cleaning keeps."""
    return profiling.outlier_counts(trip_features(spark, tables_dir))


def outlier_samples(spark, tables_dir):
    """Up to twenty example trips per plausibility rule, most extreme first."""
    return profiling.outlier_samples(trip_features(spark, tables_dir))


def feature_null_profile(spark, tables_dir):
    """Null count of each pre-trip fare-model feature."""
    return profiling.feature_null_profile(trip_features(spark, tables_dir))


def orphan_profile(spark, tables_dir):
    """Rows without a processing month, by pickup month; the twenty largest groups."""
    return profiling.orphan_profile(trip_features(spark, tables_dir))


def nonpositive_target_count(spark, tables_dir):
    """Trips whose fare without tip is zero or negative, and those without a tip value."""
    return profiling.nonpositive_target_count(trip_features(spark, tables_dir))


def feature_drift(spark, tables_dir):
    """How far each pre-trip feature moved from one month of files to the next."""
    return drift.feature_drift(trip_features(spark, tables_dir))


# Demand ----------------------------------------------------------------------


def hourly_pickup_demand(spark, tables_dir, as_of: dt.datetime | None = None):
    """Pickups per zone and clock hour."""
    return demand.hourly_pickup_demand(trip_features(spark, tables_dir), as_of)


def trim_demand_history(spark, tables_dir, as_of: dt.datetime | None = None):
    """The last two years of the hourly series before `as_of`, by default the
    end of the newest file month, so that corrupt future clocks don't count.

    The series has at most one row per zone and hour, however many trips
    there are, so it is computed once and kept: the trip scan is not
    repeated for the latest hour and for the grid's span.
    """
    as_of = as_of or landing.end_of_newest_month(_tables(spark, tables_dir).trips())
    return demand.trim_history(materialize(hourly_pickup_demand(spark, tables_dir, as_of)))


def dense_demand_grid(spark, tables_dir, as_of: dt.datetime | None = None):
    """The recent hourly series as a dense zone-by-hour grid; missing hours are zero."""
    return demand.dense_grid(trim_demand_history(spark, tables_dir, as_of))


def demand_features(spark, tables_dir, as_of: dt.datetime | None = None):
    """Calendar parts, lags and last week's mean for every zone-hour of the grid."""
    return demand.demand_features(dense_demand_grid(spark, tables_dir, as_of))


def seasonal_naive_demand(spark, tables_dir, as_of: dt.datetime | None = None):
    """Error of forecasting each hour of the last week by the same hour a week earlier."""
    return demand.seasonal_naive(materialize(demand_features(spark, tables_dir, as_of)))


def next_week_frame(spark, tables_dir, as_of: dt.datetime | None = None):
    """Each zone's last week of features moved seven days on, for forecasting."""
    return demand.next_week_frame(demand_features(spark, tables_dir, as_of))


# Fare frames and baseline --------------------------------------------------------


def fare_model_frame(spark, tables_dir, fraction: float = 1.0, seed: int = 42):
    """Fare without tip, pickup time and the fourteen pre-trip features per
    trip, of all trips or a seeded sample."""
    t = TripTables(spark, tables_dir)
    sampled = fares.sample_rows(t.trips(), fraction, seed)
    return fares.fare_model_frame(features.engineer_features(cleaning.clean_trips(sampled), t.zones()))


def sample_training_rows(spark, tables_dir, fraction: float = 0.2, seed: int = 42):
    """A seeded Bernoulli sample of the fare-model frame."""
    return fare_model_frame(spark, tables_dir, fraction, seed)


def fare_holdout_split(spark, tables_dir, as_of: dt.datetime | None = None, check: bool = True):
    """Fare rows with their split; written once, since the size check, the
    baseline and the scoring all read it."""
    split = materialize(fares.holdout_split(fare_model_frame(spark, tables_dir), as_of))
    if check:
        fares.check_split_sizes(split)
    return split


def latest_month_rows(spark, tables_dir):
    """Feature rows of the newest processing month."""
    return fares.latest_month_rows(trip_features(spark, tables_dir))


def fare_model_inputs(spark, tables_dir):
    """The seventeen numeric fare-model inputs per trip."""
    return fares.model_inputs(fare_model_frame(spark, tables_dir))


def _train_test(spark, tables_dir):
    split = fare_holdout_split(spark, tables_dir)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def pair_median_baseline(spark, tables_dir):
    """The naive fare model: median training fare per zone pair and overall."""
    train, _ = _train_test(spark, tables_dir)
    return fares.pair_median_baseline(train)


def baseline_fare_predictions(spark, tables_dir):
    """Each test trip's fare as the naive model predicts it."""
    train, test = _train_test(spark, tables_dir)
    return fares.baseline_predictions(test, fares.pair_median_baseline(train, keep=materialize))


def unseen_pair_rate(spark, tables_dir):
    """Share of test trips on zone pairs absent from training."""
    return fares.unseen_pair_rate(baseline_fare_predictions(spark, tables_dir))


# Registered linear models ----------------------------------------------------------


def _test_inputs(spark, tables_dir):
    _, test = _train_test(spark, tables_dir)
    return fares.model_inputs(test)


def fare_model_metrics(spark, tables_dir):
    """Accuracy of every registered linear fare model on the test month."""
    t = _tables(spark, tables_dir)
    return linear.model_metrics(_test_inputs(spark, tables_dir), linear.load_weights(t.model_terms()))


def compare_fare_models(spark, tables_dir):
    """Registered models against the naive model on the test month, with the 10% gate."""
    t = _tables(spark, tables_dir)
    train, test = _train_test(spark, tables_dir)
    base = fares.baseline_predictions(test, fares.pair_median_baseline(train, keep=materialize))
    return linear.compare_with_baseline(fares.model_inputs(test), base, linear.load_weights(t.model_terms()))


def ground_truth_eval(spark, tables_dir):
    """The champion scored on the newest processing month, before retraining."""
    t = _tables(spark, tables_dir)
    feats = trip_features(spark, tables_dir)
    champ = linear.champion_version(t.model_versions())
    schema = (
        "processed_year string, processing_month string, model_version bigint, test_rows bigint, "
        "mae double, rmse double, r2 double, pct_within_2usd double, pct_within_10pct double"
    )
    month = fares.latest_month(feats)
    if champ is None or month is None:
        return spark.createDataFrame([], schema)
    rows = fares.latest_month_rows(feats)
    inputs = fares.model_inputs(fares.fare_model_frame(rows))
    weights = linear.load_weights(t.model_terms(), [champ])
    weights.setdefault(champ, {})
    metrics = linear.model_metrics(inputs, weights)
    return metrics.select(
        F.lit(month[0]).alias("processed_year"), F.lit(month[1]).alias("processing_month"), "*"
    )


def _move_champion(spark, tables_dir, decision, lake=None):
    """Saves the model registry with the champion alias on the decided version."""
    lake = lake or deployment_lake(spark, tables_dir)
    read_at, _ = lake.release()
    versions = _tables(spark, tables_dir).model_versions()
    new_champion = decision.first()["new_champion_version"]
    if new_champion is None:
        raise ValueError("no fare model is registered")
    lake.publish({"model_versions": linear.move_alias(versions, new_champion)}, read_at)
    return lake.table("model_versions")


def _champion_decision(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return linear.champion_challenger(_test_inputs(spark, tables_dir), t.model_versions(), t.model_terms())


def champion_challenger(spark, tables_dir, lake=None):
    """Decides whether the newest version replaces the champion, and saves
    the model registry with the champion alias on the decided version."""
    decision = _champion_decision(spark, tables_dir)
    if decision.first()["new_champion_version"] is not None:
        _move_champion(spark, tables_dir, decision, lake)
    return decision


def promote_champion(spark, tables_dir, lake=None):
    """Moves the champion alias to the version that wins against the champion
    and returns the model registry as saved; fails without a registered version."""
    if linear.newest_version(_tables(spark, tables_dir).model_versions()) is None:
        raise ValueError("no fare model is registered")
    return _move_champion(spark, tables_dir, _champion_decision(spark, tables_dir), lake)


# Fare quotes ---------------------------------------------------------------------------


class QuoteLookups:
    """Route statistics and zone flags that quoting reads, over one dataset."""

    def __init__(self, spark, tables_dir):
        t = _tables(spark, tables_dir)
        feats = trip_features(spark, tables_dir)
        self.pairs, self.boroughs, self.global_stats = routes.route_stats(feats, t.zones(), keep=materialize)
        self.flags = zones.zone_flags(t.zones())

    def args(self):
        return self.pairs, self.boroughs, self.global_stats, self.flags


def validate_quote_requests(spark, tables_dir):
    """The first failing rule of each raw quote request, or its parsed fields."""
    return quotes.validate_requests(_tables(spark, tables_dir).quote_requests())


def estimate_quote_distance(spark, tables_dir):
    """Estimated distance of each valid quote and the tier it came from."""
    validated = validate_quote_requests(spark, tables_dir)
    return quotes.quote_distances(validated, *QuoteLookups(spark, tables_dir).args())


def quote_features(spark, tables_dir):
    """The seventeen model inputs of each valid quote, built as in training."""
    validated = validate_quote_requests(spark, tables_dir)
    return quotes.quote_features(validated, *QuoteLookups(spark, tables_dir).args())


def champion_weights(spark, tables_dir, model_version: int | None = None) -> dict[str, float]:
    t = _tables(spark, tables_dir)
    version = model_version if model_version is not None else linear.champion_version(t.model_versions())
    if version is None:
        raise ValueError("no model version given and no champion registered")
    return linear.load_weights(t.model_terms(), [version]).get(version, {})


def bulk_fare_quotes(spark, tables_dir, model_version: int | None = None):
    """A priced quote or an error for every request, with the champion model."""
    weights = champion_weights(spark, tables_dir, model_version)
    validated = validate_quote_requests(spark, tables_dir)
    return quotes.price_quotes(validated, *QuoteLookups(spark, tables_dir).args(), weights)


# Files, months and schemas ------------------------------------------------------------------


def route_landing_events(spark, tables_dir):
    """Whether each storage event names a monthly trip file to process."""
    return landing.route_events(_tables(spark, tables_dir).landing_events())


def list_loaded_months(spark, tables_dir):
    """Months present in the trip records, ascending."""
    return landing.loaded_months(_tables(spark, tables_dir).trips())


def default_run_date(spark, tables_dir) -> dt.date:
    """The day after the newest storage event: when the next run would start."""
    latest = _tables(spark, tables_dir).landing_events().agg(F.max("event_time")).first()[0]
    return (latest or dt.datetime.now()).date() + dt.timedelta(days=1)


def pending_months(spark, tables_dir, today: dt.date | None = None, months: int = 18, lag: int = 2):
    """Months of the recent history window not loaded yet."""
    day = today or default_run_date(spark, tables_dir)
    return landing.pending_months(_tables(spark, tables_dir).trips(), day, months, lag)


def conform_month_schemas(spark, tables_dir):
    """All trips under one schema; a column a month's file lacks is null."""
    t = _tables(spark, tables_dir)
    return schemas.conform_months(t.trips(), t.file_schemas())


def schema_presence_matrix(spark, tables_dir):
    """Which columns each monthly file has, from the footers."""
    return schemas.presence_matrix(_tables(spark, tables_dir).file_schemas())


def save_schema_gaps(spark, tables_dir, known_gaps=None, lake=None) -> None:
    """Saves the columns missing from some months, then fails if any gap is not
    documented, naming the columns."""
    lake = lake or deployment_lake(spark, tables_dir)
    gaps = schemas.schema_gaps(_tables(spark, tables_dir).file_schemas(), known_gaps)
    schemas.enforce_known_gaps(lake.save_snapshot(gaps, "schema_gaps"))


def schema_gap_audit(spark, tables_dir, known_gaps=None, lake=None):
    """Runs the audit of schema gaps and returns the rows it saved, also when it failed."""
    lake = lake or deployment_lake(spark, tables_dir)
    try:
        save_schema_gaps(spark, tables_dir, known_gaps, lake)
    except schemas.UndocumentedSchemaGap as error:
        logging.getLogger(__name__).warning("%s", error)
    return lake.table("schema_gaps")


# Questions -----------------------------------------------------------------------------


def zone_name_lookup(spark, tables_dir, q: str = "airport"):
    """Zones whose name contains a typed place name."""
    return zones.zone_name_lookup(_tables(spark, tables_dir).zones(), q)


def busiest_zone_in_borough(spark, tables_dir, borough: str = "Manhattan", month: str | None = None, k: int = 1):
    """The busiest pickup zones of a borough, overall or in one month."""
    t = _tables(spark, tables_dir)
    return questions.busiest_zones(trip_features(spark, tables_dir), t.zones(), borough, month, k)


# Ad hoc questions -------------------------------------------------------------------------

# A question users ask: the busiest pickup zones with their names.
DEFAULT_QUESTION = """
-- pickups per zone, busiest first
WITH per_zone AS (
  SELECT PULocationID, count(*) AS pickups FROM trip_features GROUP BY PULocationID
)
SELECT p.PULocationID, min(trim(z.Zone)) AS zone_name, p.pickups
FROM per_zone p LEFT JOIN taxi_zones z ON z.LocationID = p.PULocationID
GROUP BY p.PULocationID, p.pickups
ORDER BY p.pickups DESC, p.PULocationID;
"""


def question_views(spark, tables_dir) -> dict:
    """Short names a question may use, each built only when it is named."""
    t = _tables(spark, tables_dir)

    def forecast():
        from tripcast.plans.forecasting import forecast as make_forecast, train_demand

        return make_forecast(train_demand(spark, tables_dir))

    return {
        "trip_features": lambda: trip_features(spark, tables_dir),
        "zone_pair_stats": lambda: zone_pair_stats(spark, tables_dir),
        "borough_pair_stats": lambda: borough_pair_stats(spark, tables_dir),
        "global_route_stats": lambda: global_route_stats(spark, tables_dir),
        "taxi_zones": t.zones,
        "demand_forecast": forecast,
    }


def run_readonly_sql(spark, tables_dir, sql: str = DEFAULT_QUESTION):
    """Answers one read-only SQL question over the short table names, as JSON rows."""
    return questions.run_readonly_sql(spark, sql, question_views(spark, tables_dir))
