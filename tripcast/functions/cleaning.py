"""The cleaning predicate for raw trip records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausibility limits applied to every raw trip before any feature is built.
MAX_FARE = 1000.0
MAX_PASSENGERS = 6
MAX_DURATION_SECONDS = 86400


def trip_seconds(pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> Column:
    """Whole epoch seconds of the drop-off minus those of the pickup.

    On wall-clock (NTZ) timestamps `unix_timestamp` ignores the session zone,
    so a trip across a daylight-saving change keeps its true length.
    """
    return F.unix_timestamp(F.col(dropoff)) - F.unix_timestamp(F.col(pickup))


def is_clean_trip() -> Column:
    """True for a trip passing all twelve conditions.

    A null operand makes the conjunction null, which `filter` treats as false,
    so a null in any tested column drops the row. NaN compares above every
    number, so a NaN distance passes, as it does in the original job.
    """
    return (
        F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
        & F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") < MAX_FARE)
        & (F.col("total_amount") > 0)
        & (F.col("passenger_count") > 0)
        & (F.col("passenger_count") <= MAX_PASSENGERS)
        & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
        & (trip_seconds() < MAX_DURATION_SECONDS)
    )
