"""The passenger dimension with its past: every version with the time it was valid, and
bookings as they looked on their departure date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions import full_name, lenient_date
from skyledger.operators.carry import carried, in_order
from skyledger.operators.keys import assign_keys
from skyledger.plans.feed import accepted_rows
from skyledger.plans.history import passenger_version_timeline
from skyledger.plans.inputs import feed
from skyledger.sources.scratch import written

VERSION = ["full_name", "nationality"]


def merged_versions(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Gapless versions of each ``key`` from rows that say what ``attrs`` were from a time
    ``valid_from`` on: ``key``, ``attrs``, ``valid_from``, ``valid_to`` (NULL for the last) and
    ``is_current``.

    Of several rows with one time the greatest counts, by ``attrs`` with NULL lowest. A row that
    repeats what was valid before it opens no version (NULL equals NULL).
    """
    order = ["valid_from"]
    stated = rows.groupBy(key, "valid_from").agg(F.max(F.struct(*attrs)).alias("state"))
    known = carried(in_order(stated, [key], order), [key], order, F.col("state"), "before")
    opened = known.where(F.col("before").isNull() | (F.col("before") != F.col("state"))).drop("before")
    ends = carried(opened, [key], order, F.col("valid_from"), "valid_to", backwards=True)
    return ends.select(key, *[F.col(f"state.{c}").alias(c) for c in attrs], "valid_from", "valid_to",
                       F.col("valid_to").isNull().alias("is_current"))


def passenger_versions(timeline: DataFrame) -> DataFrame:
    """Versions of a passenger's name and nationality. Deletes end none: a passenger who is
    deleted and put back unchanged keeps one version."""
    return merged_versions(timeline.select(
        "passenger_id", "valid_from", full_name(F.col("first_name"), F.col("last_name")).alias(
            "full_name"), "nationality"), "passenger_id", VERSION)


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 passenger dimension, written as a table of its own: every version of a
    passenger with its time, numbered by passenger and time."""
    versions = passenger_versions(passenger_version_timeline(spark, data_dir))
    keyed = assign_keys(versions, "version_key", ["passenger_id", "valid_from"], 0)
    return written(keyed.select("version_key", "passenger_id", *VERSION, "valid_from", "valid_to",
                                "is_current"), "dim_passenger_versions")


def as_of(rows: DataFrame, when: str, versions: DataFrame, key: str, attrs: list[str],
          unique: list[str]) -> DataFrame:
    """``rows`` with ``attrs`` and ``valid_from`` of the version of the same ``key`` that is valid
    at the time ``when``, all NULL if there is none. Every row stays, also without a time.

    Rows and versions are put into one order by key and time, and the last version is carried
    forward. Nothing is compared pairwise, and a key with very many rows is split by time.
    ``unique`` names columns that tell the rows of a key apart. Versions leave no gaps.
    """
    order = ["_at", "_booked", *unique]
    columns = [F.col(c) for c in rows.columns]
    asked = rows.select(F.struct(*columns).alias("_row"), key, F.col(when).alias("_at"),
                        F.lit(True).alias("_booked"), *unique)
    stated = versions.select(key, F.col("valid_from").alias("_at"), F.lit(False).alias("_booked"),
                             F.struct(*attrs, "valid_from").alias("_version"))
    both = in_order(asked.unionByName(stated, allowMissingColumns=True), [key], order)
    found = carried(both, [key], order, F.col("_version"), "_valid").where("_booked")
    return found.select("_row.*", *[F.col(f"_valid.{c}").alias(c) for c in [*attrs, "valid_from"]])


def bookings_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver booking with the passenger's name and nationality as they were valid at
    midnight of its departure date."""
    bookings = accepted_rows(feed(spark, data_dir)).where(F.col("passenger_id").isNotNull()).select(
        "file_name", "line_no", "passenger_id", lenient_date(F.col("departure_date")).alias(
            "departure_date"), "flight_status", "ticket_type")
    versions = passenger_versions(passenger_version_timeline(spark, data_dir))
    timed = bookings.withColumn("_departs", F.col("departure_date").cast("timestamp_ntz"))
    return as_of(timed, "_departs", versions, "passenger_id", VERSION,
                 ["file_name", "line_no"]).drop("_departs")
