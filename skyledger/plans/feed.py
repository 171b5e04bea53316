"""Queries over the delivered lines themselves: typing, projections, quality reports."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger import schemas
from skyledger.functions import lenient_date, age_accepted
from skyledger.operators.dedup import latest_per_key
from skyledger.sources.stage import accepted_rows, csv_line, file_load_plan, rejected_rows
from skyledger.plans.inputs import feed, listing, accepted_in_load_order


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose age cannot be typed, with the offending text; they never load."""
    return rejected_rows(feed(spark, data_dir)).select("file_name", "line_no", "raw_age")


def split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger attributes of every accepted line that names a passenger."""
    return (accepted_rows(feed(spark, data_dir)).where(F.col("passenger_id").isNotNull())
            .select("file_name", "line_no", *schemas.PASSENGER_COLS))


def split_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport attributes of every accepted line, with or without a passenger."""
    return accepted_rows(feed(spark, data_dir)).select(
        "file_name", "line_no", "airport_name",
        F.col("airport_country_code").alias("country_code"), "country_name",
        F.col("airport_continent").alias("continent"))


def departure_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delivered departure-date text and the date it parses to."""
    texts = (feed(spark, data_dir).where(F.col("departure_date").isNotNull())
             .select(F.col("departure_date").alias("raw_text")).distinct())
    return texts.select("raw_text", lenient_date(F.col("raw_text")).alias("parsed"))


def file_load_plan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file with its load position, upload count and data lines."""
    return file_load_plan(listing(spark, data_dir), feed(spark, data_dir))


def duplicate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines repeated exactly (all 18 fields, NULL equal to NULL), with their
    first occurrence in load order, number of copies and number of files."""
    plan = file_load_plan(listing(spark, data_dir)).select("file_name", "load_seq")
    # Lines are compared by a digest of all their fields, and files by number: the texts stay put.
    lines = feed(spark, data_dir).join(F.broadcast(plan), "file_name").select(
        "load_seq", "line_no", F.unhex(F.sha2(csv_line(), 256)).alias("_line"))
    repeated = (lines.groupBy("_line")
                .agg(F.min(F.struct("load_seq", "line_no")).alias("_first"),
                     F.count(F.lit(1)).alias("copies"), F.count_distinct("load_seq").alias("files"))
                .where(F.col("copies") >= 2))
    return (repeated.join(F.broadcast(plan), F.col("_first.load_seq") == plan["load_seq"])
            .select(F.col("file_name").alias("first_file"),
                    F.col("_first.line_no").alias("first_line"), "copies", "files"))


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, rejects, and accepted lines without passenger, without
    airport or with an unparsable departure date."""
    lines = feed(spark, data_dir).withColumn("_ok", age_accepted(F.col("age")))
    ok = F.col("_ok")
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(~ok).alias("rejected_rows"),
        F.count_if(ok & F.col("passenger_id").isNull()).alias("no_passenger_rows"),
        F.count_if(ok & F.col("airport_name").isNull()).alias("no_airport_rows"),
        F.count_if(ok & lenient_date(F.col("departure_date")).isNull()).alias("null_date_rows"))
    files = listing(spark, data_dir).select("file_name").distinct()
    counts = ["data_rows", "rejected_rows", "no_passenger_rows", "no_airport_rows",
              "null_date_rows"]
    return (files.join(per_file, "file_name", "left")
            .select("file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in counts]))


def fact_rows_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that reach the fact: accepted, with a passenger and an airport."""
    return (accepted_rows(feed(spark, data_dir))
            .where(F.col("passenger_id").isNotNull() & F.col("airport_name").isNotNull()))


def daily_booking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per departure date, flight status and ticket type over all fact rows;
    NULL is a group of its own. One scan and a partial aggregate per task."""
    rows = fact_rows_from_feed(spark, data_dir).select(
        lenient_date(F.col("departure_date")).alias("departure_date"),
        "flight_status", "ticket_type")
    return rows.groupBy(*schemas.METRIC_KEYS).agg(
        F.count(F.lit(1)).alias("total_bookings"))


def upsert_through_file(spark: SparkSession, data_dir: str, s: int = 2) -> DataFrame:
    """Silver passengers built from the files before load position ``s``, with file
    ``s`` merged in: matched keys take all five attributes (NULL overwriting), new keys
    are inserted, keys absent from the file stay."""
    rows = accepted_in_load_order(spark, data_dir).where(F.col("passenger_id").isNotNull())
    order = ["load_seq", "line_no"]
    before = latest_per_key(rows.where(F.col("load_seq") < s), ["passenger_id"], order,
                            schemas.PASSENGER_ATTRS)
    delivery = latest_per_key(rows.where(F.col("load_seq") == s), ["passenger_id"], order,
                              schemas.PASSENGER_ATTRS)
    return before.join(delivery, "passenger_id", "left_anti").unionByName(delivery)


def _per_file_versions(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per (key, file): the file's last row for the key, and the silver row built from
    the earlier files (the previous file's last row for that key) as ``_prev_*``."""
    from pyspark.sql import Window
    last = latest_per_key(rows, [key, "load_seq", "file_name"], ["line_no"], attrs)
    w = Window.partitionBy(key).orderBy("load_seq")
    out = last.withColumn("_existed", F.lag(F.lit(True)).over(w))
    for a in attrs:
        out = out.withColumn(f"_prev_{a}", F.lag(a).over(w))
    return out


def passenger_merge_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger of each delivery: new, changed or unchanged against silver before it.

    The window runs per passenger over the files that mention it (one row per file after
    a partial aggregate), so a passenger booking very often costs one row per file."""
    rows = accepted_in_load_order(spark, data_dir).where(F.col("passenger_id").isNotNull())
    v = _per_file_versions(rows, "passenger_id", schemas.PASSENGER_ATTRS)
    changed = None
    for a in schemas.PASSENGER_ATTRS:
        d = ~F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
        changed = d if changed is None else changed | d
    outcome = (F.when(F.col("_existed").isNull(), F.lit("inserted"))
               .when(changed, F.lit("changed")).otherwise(F.lit("unchanged")))
    return v.select("file_name", "passenger_id", outcome.alias("outcome"))


def airport_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports whose country code, country or continent changed with a delivery."""
    rows = (accepted_in_load_order(spark, data_dir).where(F.col("airport_name").isNotNull())
            .select("file_name", "load_seq", "line_no", "airport_name",
                    F.col("airport_country_code").alias("country_code"), "country_name",
                    F.col("airport_continent").alias("continent")))
    attrs = ["country_code", "country_name", "continent"]
    v = _per_file_versions(rows, "airport_name", attrs)
    changed = None
    for a in attrs:
        d = ~F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
        changed = d if changed is None else changed | d
    return (v.where(F.col("_existed").isNotNull() & changed)
            .select("file_name", "airport_name",
                    F.col("_prev_country_name").alias("old_country_name"),
                    F.col("country_name").alias("new_country_name"),
                    F.col("_prev_continent").alias("old_continent"),
                    F.col("continent").alias("new_continent")))


def rows_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and entity, what an incremental silver merge of that file does: keys new
    to silver (inserted) and keys already there (matched, changed or not)."""
    rows = accepted_in_load_order(spark, data_dir)
    plan = file_load_plan(listing(spark, data_dir)).select("file_name", "load_seq")
    parts = []
    for entity, key in (("passengers", "passenger_id"), ("airports", "airport_name")):
        keyed = rows.where(F.col(key).isNotNull()).select("file_name", "load_seq",
                                                          F.col(key).alias("_key")).distinct()
        first = keyed.groupBy("_key").agg(F.min("load_seq").alias("_first_seq"))
        per_file = (keyed.join(first, "_key")
                    .groupBy("file_name")
                    .agg(F.count_if(F.col("load_seq") == F.col("_first_seq")).alias("inserted"),
                         F.count_if(F.col("load_seq") != F.col("_first_seq")).alias("matched")))
        parts.append(plan.join(per_file, "file_name", "left").select(
            "file_name", F.lit(entity).alias("entity"),
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
            F.coalesce("matched", F.lit(0)).cast("long").alias("matched")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("rows_affected", F.col("inserted") + F.col("matched"))


def literal_merge(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """The table a merge leaves when each delivery is merged as it comes, one run per
    file in load order, with a source that is not deduplicated.

    In the run of the first file holding a key, nothing matches, so every one of that
    file's rows for the key is inserted. Every later run matches those copies and
    updates them all from one source row; the last row in row order is taken. A NULL
    key never matches, so each of its rows is inserted. Computed in one aggregate and
    one join instead of one merge per file.
    """
    last = F.max_by(F.struct(*[F.col(a) for a in attrs]), F.struct("load_seq", "line_no"))
    per_key = (rows.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.min("load_seq").alias("_first_seq"), F.max("load_seq").alias("_last_seq"),
                    last.alias("_last")))
    keyed = rows.where(F.col(key).isNotNull()).join(per_key, key)
    updated = F.col("_last_seq") > F.col("_first_seq")
    kept = (keyed.where(F.col("load_seq") == F.col("_first_seq"))
            .select(key, *[F.when(updated, F.col(f"_last.{a}")).otherwise(F.col(a)).alias(a)
                           for a in attrs]))
    return kept.unionByName(rows.where(F.col(key).isNull()).select(key, *attrs))


def silver_passengers_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver passengers when every file is merged without deduplicating its source:
    a passenger repeated in its first file keeps one row per repeat."""
    rows = accepted_in_load_order(spark, data_dir).where(F.col("passenger_id").isNotNull())
    return literal_merge(rows, "passenger_id", schemas.PASSENGER_ATTRS)


def silver_airports_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver airports when every line is merged by name alone without deduplication:
    repeats of a name in its first file stay, and every line without a name is added."""
    rows = accepted_in_load_order(spark, data_dir).select(
        "load_seq", "line_no", "airport_name",
        F.col("airport_country_code").alias("country_code"), "country_name",
        F.col("airport_continent").alias("continent"))
    return literal_merge(rows, "airport_name", schemas.AIRPORT_COLS[1:])
