"""Fare quotes in bulk: validate raw requests, estimate the trip distance
from route history, rebuild the model inputs exactly as training does, and
price each request with a linear model and a minimum fare.

Every lookup (route statistics, zone flags, model weights) is small next to
the request stream, so requests are never shuffled to meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions import quotes as rules
from tripcast.functions.calendar import pickup_calendar, pickup_flags, season_one_hot
from tripcast.operators.fares import MODEL_INPUTS
from tripcast.operators.features import location_flags
from tripcast.operators.linear import linear_prediction

MIN_FARE = 3.00
CURRENCY = "USD"


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: the first failing rule, or the parsed request.

    Each body is parsed once; the four fields and their types are then
    extracted once per request, and every rule reads those small values.
    """
    text = rules.body_text(F.col("body"))
    parsed = requests.select(
        "request_id", rules.parse_document(text).alias("_v"), rules.is_object_text(text).alias("_obj")
    )
    fields = parsed.select("request_id", "_v", "_obj", *[c.alias(n) for n, c in rules.field_columns(F.col("_v")).items()])
    typed = fields.withColumns(rules.type_columns())
    typed = typed.withColumn("_pickup_ts", rules.pickup_time())
    kind, name = rules.first_error(F.col("_v"), F.col("_obj"))
    checked = typed.withColumns({"error_kind": kind, "error_field": name})
    valid = F.col("error_kind").isNull()
    return checked.select(
        "request_id",
        valid.alias("valid"),
        "error_kind",
        "error_field",
        F.when(valid, rules.int_value("pickup_zone")).alias("pickup_zone"),
        F.when(valid, rules.int_value("dropoff_zone")).alias("dropoff_zone"),
        F.when(valid, F.coalesce(rules.int_value("passenger_count"), F.lit(rules.DEFAULT_PASSENGERS))).alias(
            "passenger_count"
        ),
        F.when(valid, F.col("_pickup_ts")).alias("pickup_datetime"),
    )


def estimate_distance(
    requests: DataFrame,
    pair_stats: DataFrame,
    borough_stats: DataFrame,
    global_stats: DataFrame,
    flags: DataFrame,
) -> DataFrame:
    """Adds estimated_distance and distance_source to requests with zones.

    Reliable pair median ('pair'), else the median of the boroughs' pair in
    any count ('borough'), else the global median ('global'). All joins are
    left joins that keep the request rows in place: the borough table and
    zone flags are bounded by the zone lookup and broadcast, and the pair
    table is left to the adaptive planner, which broadcasts it when its
    measured size is small and splits a skewed pair otherwise.
    """
    pairs = pair_stats.filter(F.col("reliable")).select(
        F.col("PULocationID").alias("_pp"),
        F.col("DOLocationID").alias("_pd"),
        F.col("median_trip_distance").alias("_pair_distance"),
    )
    pu_b = F.broadcast(flags.select(F.col("LocationID").alias("_pu_id"), F.col("borough").alias("_pu_b")))
    do_b = F.broadcast(flags.select(F.col("LocationID").alias("_do_id"), F.col("borough").alias("_do_b")))
    boroughs = F.broadcast(
        borough_stats.select(
            F.col("PUBorough").alias("_bp"),
            F.col("DOBorough").alias("_bd"),
            F.col("median_trip_distance").alias("_borough_distance"),
            F.lit(True).alias("_borough_found"),
        )
    )
    global_distance = global_stats.select(F.max("global_median_distance")).scalar()
    joined = (
        requests.join(
            pairs, (F.col("PULocationID") == F.col("_pp")) & (F.col("DOLocationID") == F.col("_pd")), "left"
        )
        .join(pu_b, F.col("PULocationID") == F.col("_pu_id"), "left")
        .join(do_b, F.col("DOLocationID") == F.col("_do_id"), "left")
        .join(boroughs, (F.col("_pu_b") == F.col("_bp")) & (F.col("_do_b") == F.col("_bd")), "left")
    )
    found_pair = F.col("_pp").isNotNull()
    found_borough = F.coalesce(F.col("_borough_found"), F.lit(False))
    source = F.when(found_pair, F.lit("pair")).when(found_borough, F.lit("borough")).otherwise(F.lit("global"))
    distance = (
        F.when(found_pair, F.col("_pair_distance"))
        .when(found_borough, F.col("_borough_distance"))
        .otherwise(global_distance)
    )
    out = joined.withColumns({"estimated_distance": distance, "distance_source": source})
    return out.drop("_pp", "_pd", "_pair_distance", "_pu_id", "_pu_b", "_do_id", "_do_b", "_bp", "_bd",
                    "_borough_distance", "_borough_found")


def _request_zones(validated: DataFrame) -> DataFrame:
    return validated.withColumns(
        {
            "PULocationID": F.col("pickup_zone"),
            "DOLocationID": F.col("dropoff_zone"),
            "tpep_pickup_datetime": F.col("pickup_datetime"),
        }
    )


def _with_model_inputs(estimated: DataFrame, flags: DataFrame) -> DataFrame:
    """Adds the seventeen model inputs (doubles) with the training functions."""
    df = estimated.withColumn("trip_distance", F.col("estimated_distance"))
    df = df.withColumns(pickup_calendar()).withColumns(pickup_flags())
    df = location_flags(df, flags)
    numeric = [c for c in MODEL_INPUTS if not c.startswith("season_")]
    return df.withColumns(
        {**{c: F.col(c).cast("double") for c in numeric}, **season_one_hot(F.col("season"))}
    )


def quote_distances(validated: DataFrame, pair_stats, borough_stats, global_stats, flags) -> DataFrame:
    """Estimated distance and its source for each valid request."""
    valid = _request_zones(validated.filter(F.col("valid")))
    est = estimate_distance(valid, pair_stats, borough_stats, global_stats, flags)
    return est.select("request_id", "PULocationID", "DOLocationID", "estimated_distance", "distance_source")


def quote_features(validated: DataFrame, pair_stats, borough_stats, global_stats, flags) -> DataFrame:
    """The seventeen model inputs of each valid request, as doubles.

    Calendar parts, flags and location flags come from the same functions
    that build the training features, so a request equal to a trip gets that
    trip's inputs except the distance, which is estimated.
    """
    valid = _request_zones(validated.filter(F.col("valid")))
    est = estimate_distance(valid, pair_stats, borough_stats, global_stats, flags)
    return _with_model_inputs(est, flags).select("request_id", *MODEL_INPUTS)


def request_inputs(validated: DataFrame, pair_stats, borough_stats, global_stats, flags) -> DataFrame:
    """Every request with its model inputs, in place: valid and invalid ones flow
    through the same left joins, so none is joined back to the request list."""
    return _with_model_inputs(estimate_distance(_request_zones(validated), pair_stats, borough_stats, global_stats, flags), flags)


def priced(scored: DataFrame, prediction: Column, min_fare: float = MIN_FARE, with_source: bool = False) -> DataFrame:
    """One row per request: max(prediction, min_fare) rounded to cents, halves up,
    in USD; an invalid request keeps its error and gets no fare. `with_source`
    adds where the distance came from."""
    fare = F.round(F.greatest(prediction, F.lit(float(min_fare))), 2)
    valid = F.coalesce(F.col("valid"), F.lit(False))
    return scored.select(
        "request_id",
        "valid",
        "error_kind",
        "error_field",
        *([F.when(valid, F.col("distance_source")).alias("distance_source")] if with_source else []),
        F.when(valid, fare).alias("estimated_fare_total"),
        F.when(valid, F.lit(CURRENCY)).alias("currency"),
    )


def price_quotes(
    validated: DataFrame,
    pair_stats: DataFrame,
    borough_stats: DataFrame,
    global_stats: DataFrame,
    flags: DataFrame,
    weights: dict[str, float],
    min_fare: float = MIN_FARE,
) -> DataFrame:
    """A fare or an error for every request, with a linear model."""
    scored = request_inputs(validated, pair_stats, borough_stats, global_stats, flags)
    return priced(scored, linear_prediction(weights), min_fare)


# Reference SQL (DuckDB) of request validation, with DuckDB's own JSON reader.
VALIDATE_QUOTE_REQUESTS_SQL = r"""
WITH b AS (
  SELECT request_id, CASE WHEN body IS NULL OR body = '' THEN '{}' ELSE body END AS j FROM quote_requests
),
p0 AS (
  SELECT request_id, json_valid(j) AS ok, CASE WHEN json_valid(j) THEN j ELSE 'null' END AS j FROM b
),
p AS (SELECT request_id, j, ok, json_type(j) = 'OBJECT' AS obj FROM p0),
t AS (
  SELECT request_id, CASE WHEN obj THEN j ELSE '{}' END AS j, ok, obj,
    CASE WHEN obj THEN json_type(j, '$.pickup_zone') END AS t_pz,
    CASE WHEN obj THEN json_type(j, '$.dropoff_zone') END AS t_dz,
    CASE WHEN obj THEN json_type(j, '$.pickup_datetime') END AS t_dt,
    CASE WHEN obj THEN json_type(j, '$.passenger_count') END AS t_pc
  FROM p
),
v AS (
  SELECT *,
    t_pz IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.pickup_zone') AS BIGINT) BETWEEN 1 AND 263 AS pz_ok,
    t_dz IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.dropoff_zone') AS BIGINT) BETWEEN 1 AND 263 AS dz_ok,
    t_pc IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.passenger_count') AS BIGINT) BETWEEN 1 AND 4 AS pc_ok,
    CASE WHEN t_dt = 'VARCHAR' THEN json_extract_string(j, '$.pickup_datetime') END AS s_dt
  FROM t
),
w AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_dt, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              AND CAST(substr(s_dt, 18, 2) AS INTEGER) < 60
         THEN try_strptime(substr(s_dt, 1, 10) || ' ' || substr(s_dt, 12, 8), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM v
),
e AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'invalid_json'
         WHEN NOT obj OR t_pz IS NULL OR t_dz IS NULL OR t_dt IS NULL THEN 'missing'
         WHEN NOT coalesce(pz_ok, false) OR NOT coalesce(dz_ok, false) THEN 'bad_value'
         WHEN t_pc IS NOT NULL AND NOT coalesce(pc_ok, false) THEN 'bad_value'
         WHEN ts IS NULL THEN 'bad_value' END AS error_kind,
    CASE WHEN NOT ok THEN NULL
         WHEN NOT obj OR t_pz IS NULL THEN 'pickup_zone'
         WHEN t_dz IS NULL THEN 'dropoff_zone'
         WHEN t_dt IS NULL THEN 'pickup_datetime'
         WHEN NOT coalesce(pz_ok, false) THEN 'pickup_zone'
         WHEN NOT coalesce(dz_ok, false) THEN 'dropoff_zone'
         WHEN t_pc IS NOT NULL AND NOT coalesce(pc_ok, false) THEN 'passenger_count'
         WHEN ts IS NULL THEN 'pickup_datetime' END AS error_field
  FROM w
)
SELECT request_id, error_kind IS NULL AS valid, error_kind, error_field,
  CASE WHEN error_kind IS NULL THEN CAST(json_extract(j, '$.pickup_zone') AS INTEGER) END AS pickup_zone,
  CASE WHEN error_kind IS NULL THEN CAST(json_extract(j, '$.dropoff_zone') AS INTEGER) END AS dropoff_zone,
  CASE WHEN error_kind IS NULL THEN coalesce(CAST(json_extract(j, '$.passenger_count') AS INTEGER), 1) END
    AS passenger_count,
  CASE WHEN error_kind IS NULL THEN ts END AS pickup_datetime
FROM e
"""


def _quote_chain_sql() -> str:
    """Reference SQL (DuckDB) of the quote chain up to the model inputs."""
    from tripcast.operators.features import TRIP_FEATURES_SQL
    from tripcast.operators.zones import ZONE_FLAGS_SQL

    return f"""
WITH v AS ({VALIDATE_QUOTE_REQUESTS_SQL}),
f AS ({TRIP_FEATURES_SQL}),
flags AS ({ZONE_FLAGS_SQL}),
pairs AS (SELECT PULocationID, DOLocationID, round(quantile_disc(trip_distance, 0.5), 2) AS d
          FROM f GROUP BY PULocationID, DOLocationID HAVING count(*) >= 10),
bor AS (SELECT pz.Borough AS pb, dz.Borough AS db, round(quantile_disc(trip_distance, 0.5), 2) AS d
        FROM f JOIN taxi_zones pz ON f.PULocationID = pz.LocationID
               JOIN taxi_zones dz ON f.DOLocationID = dz.LocationID GROUP BY ALL),
gstat AS (SELECT quantile_disc(trip_distance, 0.5) AS d FROM f),
est AS (
  SELECT v.*, v.pickup_zone AS PULocationID, v.dropoff_zone AS DOLocationID,
    CASE WHEN p.PULocationID IS NOT NULL THEN p.d WHEN b.pb IS NOT NULL THEN b.d ELSE gstat.d END
      AS estimated_distance,
    CASE WHEN p.PULocationID IS NOT NULL THEN 'pair' WHEN b.pb IS NOT NULL THEN 'borough' ELSE 'global' END
      AS distance_source,
    pf.is_manhattan AS pu_m, df.is_manhattan AS do_m, pf.is_airport AS pu_a, df.is_airport AS do_a
  FROM v
  LEFT JOIN pairs p ON p.PULocationID = v.pickup_zone AND p.DOLocationID = v.dropoff_zone
  LEFT JOIN flags pf ON pf.LocationID = v.pickup_zone
  LEFT JOIN flags df ON df.LocationID = v.dropoff_zone
  LEFT JOIN bor b ON b.pb = pf.borough AND b.db = df.borough
  CROSS JOIN gstat
),
x AS (
  SELECT request_id, valid, error_kind, error_field, estimated_distance, distance_source,
    CAST(PULocationID AS DOUBLE) AS PULocationID, CAST(DOLocationID AS DOUBLE) AS DOLocationID,
    estimated_distance AS trip_distance, CAST(passenger_count AS DOUBLE) AS passenger_count,
    CAST(hour(pickup_datetime) AS DOUBLE) AS pickup_hour,
    CAST(dayofweek(pickup_datetime) + 1 AS DOUBLE) AS pickup_day_of_week,
    CAST(month(pickup_datetime) AS DOUBLE) AS pickup_month,
    CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1.0 ELSE 0.0 END AS is_weekend,
    CASE WHEN hour(pickup_datetime) BETWEEN 7 AND 9 OR hour(pickup_datetime) BETWEEN 17 AND 19
         THEN 1.0 ELSE 0.0 END AS is_rush_hour,
    CAST(coalesce(pu_m, false) AS INTEGER) * 1.0 AS pickup_manhattan,
    CAST(coalesce(do_m, false) AS INTEGER) * 1.0 AS dropoff_manhattan,
    CAST(coalesce(pu_m OR do_m, false) AS INTEGER) * 1.0 AS manhattan_trip,
    CAST(coalesce(pu_a OR do_a, false) AS INTEGER) * 1.0 AS is_airport_trip,
    CASE WHEN month(pickup_datetime) IN (9, 10, 11) THEN 1.0 ELSE 0.0 END AS season_fall,
    CASE WHEN month(pickup_datetime) IN (3, 4, 5) THEN 1.0 ELSE 0.0 END AS season_spring,
    CASE WHEN month(pickup_datetime) IN (6, 7, 8) THEN 1.0 ELSE 0.0 END AS season_summer,
    CASE WHEN month(pickup_datetime) IN (12, 1, 2) THEN 1.0 ELSE 0.0 END AS season_winter
  FROM est
)"""


ESTIMATE_QUOTE_DISTANCE_SQL = _quote_chain_sql() + """
SELECT request_id, CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
  estimated_distance, distance_source
FROM x WHERE valid
"""

QUOTE_FEATURES_SQL = _quote_chain_sql() + f"""
SELECT request_id, {", ".join(MODEL_INPUTS)} FROM x WHERE valid
"""

BULK_FARE_QUOTES_SQL = (
    _quote_chain_sql()
    + """,
champ AS (SELECT max(model_version) AS v FROM model_versions WHERE alias = 'champion'),
w AS (SELECT term, weight FROM (SELECT DISTINCT model_version, term, weight FROM model_terms), champ
      WHERE model_version = champ.v),
wp AS (SELECT """
    + ", ".join(
        f"coalesce(max(CASE WHEN term = '{t}' THEN weight END), 0) AS w_{t}" for t in ("intercept",) + MODEL_INPUTS
    )
    + """ FROM w)
SELECT request_id, valid, error_kind, error_field,
  CASE WHEN valid THEN round(greatest(w_intercept"""
    + "".join(f" + w_{t} * {t}" for t in MODEL_INPUTS)
    + """, 3.0), 2) END AS estimated_fare_total,
  CASE WHEN valid THEN 'USD' END AS currency
FROM x CROSS JOIN wp
"""
)
