"""Operational reports: hot keys, skew, data drift, sketches and statement activity."""


from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyledger import schemas
from skyledger.functions import lenient_date
from skyledger.sources.stage import accepted_rows
from skyledger.plans.inputs import feed, listing, table, warehouse_after_daily_run
from skyledger.plans.feed import fact_rows_from_feed


def _silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_rows(feed(spark, data_dir)).where(F.col("passenger_id").isNotNull())


def frequent_passengers_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Passenger ids whose booking count ranks within the top ``k``, ties kept.

    The k-th largest count comes from a distributed top-k (k numbers reach the driver).
    Ranks are computed over the distinct counts at or above it (at most k values, so
    that window is tiny) and joined back by count; no window ever runs over passengers.
    """
    counts = _silver_bookings(spark, data_dir).groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("bookings"))
    top = counts.orderBy(F.desc("bookings")).limit(k).agg(F.min("bookings")).first()[0]
    if top is None:
        return counts.where(F.lit(False)).withColumn("booking_rank", F.lit(0))
    hot = counts.where(F.col("bookings") >= F.lit(top))
    per_count = hot.groupBy("bookings").agg(F.count(F.lit(1)).alias("_ids"))
    above = Window.orderBy(F.desc("bookings")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select(
        "bookings", (F.coalesce(F.sum("_ids").over(above), F.lit(0)) + 1).cast("int")
        .alias("booking_rank"))
    return hot.join(F.broadcast(ranks), "bookings").select("passenger_id", "bookings",
                                                           "booking_rank")


def passenger_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers whose delivered attributes disagree between lines (NULL is one value). Lines
    are first reduced to each passenger's distinct attribute rows, most often very few."""
    names = {"first_name": "first_names", "last_name": "last_names", "gender": "genders",
             "age": "ages", "nationality": "nationalities"}
    kinds = _silver_bookings(spark, data_dir).groupBy("passenger_id", *names).agg(
        F.count(F.lit(1)).alias("n"))
    values = {n: (F.count_distinct(c) + F.max(F.col(c).isNull().cast("long"))).alias(n)
              for c, n in names.items()}
    return kinds.groupBy("passenger_id").agg(F.sum("n").alias("lines"), *values.values()).where(
        F.greatest(*names.values()) > 1)


def approx_age_quantiles(spark: SparkSession, data_dir: str,
                         accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile age per departure continent from mergeable quantile
    summaries (rank error about 1/accuracy), with the exact count of ages."""
    rows = _silver_bookings(spark, data_dir)
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (rows.groupBy("airport_continent")
            .agg(F.count("age").alias("ages"), q.alias("_q"))
            .where(F.col("ages") > 0)
            .select("airport_continent", "ages",
                    F.col("_q")[0].cast("long").alias("median_age"),
                    F.col("_q")[1].cast("long").alias("p90_age")))


def approx_distinct_passengers_daily(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Distinct passengers per departure date from HyperLogLog++ sketches."""
    rows = fact_rows_from_feed(spark, data_dir).select(
        lenient_date(F.col("departure_date")).alias("departure_date"), "passenger_id")
    return rows.groupBy("departure_date").agg(
        F.approx_count_distinct("passenger_id", rsd).cast("double").alias("estimated_passengers"))


def approx_top_airports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` airports with the most fact rows and their counts.

    Airports are few, so each task keeps one counter
    per airport in its partial aggregate and the shuffle carries at most that many rows
    per task; this costs less than any sketch and the counts come out exact. The top-k
    runs as a distributed take-ordered."""
    counts = fact_rows_from_feed(spark, data_dir).groupBy("airport_name").agg(
        F.count(F.lit(1)).cast("double").alias("estimated_bookings"))
    return counts.orderBy(F.desc("estimated_bookings"), "airport_name").limit(k)


def hub_airport_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's share of all fact rows, to size joins around the hub."""
    counts = fact_rows_from_feed(spark, data_dir).groupBy("airport_name").agg(
        F.count(F.lit(1)).alias("bookings"))
    total = counts.agg(F.sum("bookings")).first()[0] or 0
    return counts.withColumn("share", F.col("bookings") / F.lit(float(total) if total else None))


def statement_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per day, role and status, with how many were timed and how long."""
    st = table(spark, data_dir, "statement_history")
    # The difference of two zone-less times, so that no change of clocks comes in.
    secs = (F.col("end_time") - F.col("start_time")).cast("interval second").cast(
        "decimal(18,6)").cast("double")
    return (st.withColumn("_secs", secs)
            .groupBy(F.to_date("start_time").alias("activity_date"), "role_name",
                     "execution_status")
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.count("end_time").alias("timed_statements"),
                 F.sum("_secs").alias("total_seconds"),
                 F.max("_secs").alias("max_seconds")))


def late_bookings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and airport with a late booking: all bookings, those that depart before the day
    their file first landed, and the most days in between. It sizes late-data handling."""
    landed = listing(spark, data_dir).groupBy("file_name").agg(
        F.to_date(F.min("landed_at")).alias("landed"))
    rows = fact_rows_from_feed(spark, data_dir).select(
        "file_name", "airport_name", lenient_date(F.col("departure_date")).alias("departs"))
    days = F.date_diff("landed", "departs")
    return (rows.groupBy("file_name", "airport_name", "departs").agg(F.count(F.lit(1)).alias("n"))
            .join(landed, "file_name").groupBy("file_name", "airport_name")
            .agg(F.sum("n").alias("bookings"),
                 F.sum(F.when(days > 0, F.col("n")).otherwise(0)).alias("late_bookings"),
                 F.max(days).cast("long").alias("max_days_late"))
            .where(F.col("late_bookings") > 0))


def airport_disruption_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and month of departure: the share of delayed or cancelled bookings, the share of
    the month before, and the airport's rank on its continent (1 is the worst, ties share it)."""
    wh = warehouse_after_daily_run(spark, data_dir)
    status = F.lower(F.trim("flight_status"))
    counts = (wh.read("fact_bookings").where(F.col("departure_date").isNotNull())
              .groupBy("airport_key", F.trunc("departure_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("bookings"),
                   F.count_if(status.isin("delayed", "cancelled")).alias("disrupted")))
    # From here on there is one row per airport and month.
    shares = counts.join(wh.read("dim_airports"), "airport_key").withColumn(
        "disrupted_share", F.col("disrupted") / F.col("bookings"))
    months = Window.partitionBy("airport_name").orderBy("month")
    just_before = F.lag("month").over(months) == F.add_months("month", -1)
    rank = F.rank().over(Window.partitionBy("continent", "month").orderBy(F.desc("disrupted_share")))
    return shares.select(
        "airport_name", "month", "continent", "bookings", "disrupted", "disrupted_share",
        F.when(just_before, F.lag("disrupted_share").over(months)).alias("previous_share"),
        rank.cast("long").alias("continent_rank"))
