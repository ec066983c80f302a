"""Fare quotes as a stream: each micro-batch of requests is validated and
priced exactly as in bulk, against lookups and a model fixed for the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripcast.operators import quotes
from tripcast.plans import batch
from tripcast.sources.staging import broadcast_if_small, materialize
from tripcast.sources.lake import checkpoint_root, fresh_folder, shared_root

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
QUOTE_SCHEMA = (
    "request_id bigint, valid boolean, error_kind string, error_field string, "
    "estimated_fare_total double, currency string"
)


# New request files taken per micro-batch, so a backlog is answered in
# bounded batches rather than one.
MAX_FILES_PER_BATCH = 200


def request_stream(
    spark: SparkSession, folder: str, file_glob: str = "quote_requests*.parquet", max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """New request files in `folder`, read as a stream with a fixed schema. What
    `file_glob` matches may be files or tables, which are folders of files."""
    source = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files)
    return source.parquet(f"{folder.rstrip('/')}/{file_glob}")


# Most zone pairs a broadcast lookup may hold; zone ids bound it far below this.
MAX_BROADCAST_PAIRS = 2_000_000


def fixed_lookups(lookups: tuple) -> tuple:
    """Computes the lookups once for the whole run.

    A streaming query re-plans its static side every micro-batch and runs
    without adaptive execution, so each lookup is materialized first (no
    re-scan of the trips per batch) and the pair table is broadcast only
    after its size is checked; beyond the limit the requests are shuffled.
    """
    pairs, boroughs, global_stats, flags = (materialize(df) for df in lookups)
    return broadcast_if_small(pairs, MAX_BROADCAST_PAIRS), boroughs, global_stats, flags


def start_quote_stream(
    requests: DataFrame,
    lookups: tuple,
    weights: dict[str, float],
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Prices each micro-batch and appends it to a Parquet sink.

    The stream is stateless: lookups are static DataFrames joined to every
    batch. The file sink commits each batch once in its own log and the
    checkpoint records what was read, so a restart neither repeats nor
    loses a request.
    """
    validated = quotes.validate_requests(requests)
    priced = quotes.price_quotes(validated, *lookups, weights)
    writer = priced.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_dir)


def stream_fare_quotes(spark: SparkSession, tables_dir: str, sink_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Runs the quote stream over every request file present and returns the
    quotes written by the sink."""
    sink = sink_dir or fresh_folder(shared_root(spark), "quote-stream")
    ckpt = checkpoint_dir or fresh_folder(checkpoint_root(spark), "quote-stream")
    lookups = fixed_lookups(batch.QuoteLookups(spark, tables_dir).args())
    weights = batch.champion_weights(spark, tables_dir)
    query = start_quote_stream(request_stream(spark, tables_dir), lookups, weights, sink, ckpt)
    query.awaitTermination()
    return spark.read.schema(QUOTE_SCHEMA).parquet(sink)
