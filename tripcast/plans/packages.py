"""The fare-quote package: a boosted fare model and the lookups that quoting reads,
saved together in one folder. Quotes from a package read no trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import fares, models, quotes, routes, zones
from tripcast.operators.boosting import BoostedTrees, Settings
from tripcast.plans import batch, training
from tripcast.plans.lookups import export_lookups, load_lookups
from tripcast.sources.lake import Lake, deployment_lake, fresh_folder
from tripcast.sources.landing import end_of_newest_month
from tripcast.sources.staging import materialize
from tripcast.sources.tables import TripTables

PACKAGE = "quote_package"


def build_package(spark: SparkSession, tables_dir: str, folder: str, how: Settings = models.FARE_BOOSTER) -> None:
    """Trains the fare model on trips before the end of the newest file month, and
    saves it with the route statistics and zone flags of all trips under `folder`."""
    tables = TripTables(spark, tables_dir)
    train, _ = training.split_frame(spark, tables_dir, as_of=end_of_newest_month(tables.trips()))
    models.fit_fare_booster(fares.model_inputs(train), how).save(spark, f"{folder}/model")
    stats = routes.route_stats(batch.trip_features(spark, tables_dir), tables.zones(), keep=materialize)
    names = ("zone_pair_stats", "borough_pair_stats", "global_stats")
    export_lookups(dict(zip(names, stats)), zones.zone_flags(tables.zones()), folder)


def quote(requests: DataFrame, folder: str) -> DataFrame:
    """Answers raw quote requests from the package in `folder`: a fare or an error
    for each, and where the distance came from. Without the package's borough file
    the distance falls from the zone pair to the overall one."""
    spark = requests.sparkSession
    saved = load_lookups(spark, folder)
    lookups = saved["zone_pair_stats"], saved["borough_pair_stats"], saved["global_stats"], saved["zone_flags"]
    scored = BoostedTrees.load(spark, f"{folder}/model").transform(quotes.request_inputs(quotes.validate_requests(requests), *lookups))
    return quotes.priced(scored, F.col("prediction"), with_source=True)


def quote_from_package(
    spark: SparkSession, tables_dir: str, how: Settings = models.FARE_BOOSTER, lake: Lake | None = None
) -> DataFrame:
    """Builds a new package, puts it in service, and answers every request from it."""
    lake = lake or deployment_lake(spark, tables_dir)
    folder = fresh_folder(lake.path(PACKAGE), "v")
    build_package(spark, tables_dir, folder, how)
    lake.release_folders({PACKAGE: folder})
    return quote(TripTables(spark, tables_dir).quote_requests(), lake.release()[1][PACKAGE])
