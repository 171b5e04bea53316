"""Daily runs of a new warehouse for many files at once.

Every file has a run of its own, with its own batches, keys, audit rows and commits, and each
table holds after each run what it would hold if the runs had come one after another. But a table's
rows of all runs are written together, so the number of Spark jobs doesn't grow with the files.
Where a run depends on the one before it, a key's versions are put in the order of the runs: there
is at most one per run, however many lines name the key.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F, types as T

from skyledger import schemas
from skyledger.functions import full_name
from skyledger.operators.keys import assign_keys
from skyledger.operators.merge import CHANGED, INSERTED, UNCHANGED, upsert_changes
from skyledger.plans import layers
from skyledger.sources.scratch import CODEC, small_table, written
from skyledger.sources.stage import Delivery
from skyledger.sources.tables import Warehouse

BATCHES = 3  # of a run: bronze, silver, gold


def outcomes(versions: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """``versions`` (at most one per key and ``batch_id``) tagged as an upsert of one batch after
    another into an empty table would find them, each with the version before it."""
    earlier = F.lag(F.struct(*attrs)).over(Window.partitionBy(key).orderBy("batch_id"))
    rows = versions.withColumn("_old", earlier)
    outcome = (F.when(F.col("_old").isNull(), INSERTED)
               .when(F.struct(*attrs).eqNullSafe(F.col("_old")), UNCHANGED).otherwise(CHANGED))
    return rows.select("batch_id", key, *attrs, outcome.alias("_outcome"),
                       F.col("batch_id").alias("_old_batch_id"), F.col(key).alias(f"_old_{key}"),
                       *[F.col(f"_old.{c}").alias(f"_old_{c}") for c in attrs])


def per_batch(rows: DataFrame) -> dict[int, int]:
    return {r.batch_id: r["count"] for r in rows.groupBy("batch_id").count().collect()}


def upsert_dimension(wh: Warehouse, table: str, last: int, images: DataFrame, natural: str, key: str,
                     attrs: list[str]) -> tuple[DataFrame, dict[int, int], dict[int, int]]:
    """Upsert each batch's ``images`` (one per natural key) into the new dimension ``table``.
    Returns each natural key with its surrogate key, how many keys each batch issued, and how many
    rows it wrote."""
    found = written(outcomes(images, natural, attrs), "outcomes", CODEC)
    fresh = assign_keys(found.where(F.col("_outcome") == INSERTED), key, ["batch_id", natural], 0)
    keys = fresh.select(natural, key)
    changed = found.where(F.col("_outcome") == CHANGED).join(keys, natural)
    rows = wh.write_batches(table, upsert_changes(
        fresh.unionByName(changed).withColumn(f"_old_{key}", F.col(key)),
        ["batch_id", key, natural, *attrs]), last)
    return keys, per_batch(fresh), rows


def running_metrics(fact: DataFrame, last: int) -> DataFrame:
    """The daily metrics after each run, every group counted over the whole fact by then. A count
    that holds from ``batch_id`` to ``_upto`` (at most the ``last`` batch) is one row, so that the
    rows grow with the fact, not with runs times groups."""
    keys = schemas.METRIC_KEYS
    order = Window.partitionBy(*keys).orderBy("batch_id")
    # A count stays as it is until the group's next one; gold batches are BATCHES apart.
    return (fact.groupBy(*keys, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("total_bookings", F.sum("_n").over(order))
            .withColumn("_upto", F.coalesce(F.lead("batch_id").over(order) - BATCHES, F.lit(last)).cast("long")))


def inserted_metrics(counts: DataFrame, runs: DataFrame, last: int) -> DataFrame:
    """Of the ``counts`` of :func:`running_metrics`, the table after the ``last`` batch if a group with
    a NULL column gets another row in every run: it holds all rows of the earlier ones."""
    matched = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in schemas.METRIC_KEYS])
    since = F.when(matched, last).otherwise(F.col("batch_id")).cast("long")
    rows = counts.where(~matched | (F.col("_upto") == last)).select(
        *schemas.METRIC_KEYS, "total_bookings",
        F.explode(F.sequence(since, "_upto", F.lit(BATCHES).cast("long"))).alias("_written_batch"))
    stamps = runs.select(F.col("gold").alias("_written_batch"), F.col("landed_at").alias("last_updated"))
    return rows.join(stamps, "_written_batch").withColumn("batch_id", F.lit(last))


def run_all(wh: Warehouse, delivery: Delivery, plan: list, on_write: layers.Hook = None,
            metrics_null_keys: str = "match") -> None:
    """One daily run per file of ``plan`` (in load order) on a new warehouse, each run's clock its
    file's landing. All become visible together; if anything fails, none of them happened."""
    # One row per file, as the plan.
    runs = F.broadcast(small_table(
        wh.spark, [(r.file_name, i, r.first_landed_at, BATCHES * i - 2, BATCHES * i) for i, r in enumerate(plan, 1)],
        "file_name string, load_seq bigint, landed_at timestamp_ntz, batch_id bigint, gold bigint"))
    last = BATCHES * len(plan)
    rows: dict[str, dict[int, int]] = {}  # by table and batch

    def note(table: str, count: dict[int, int]) -> None:
        rows[table] = count
        layers._after_write(on_write, table)

    def write(table: str, frame: DataFrame) -> None:
        note(table, wh.write_batches(table, frame, last))

    def following(table: str) -> DataFrame:
        """What the runs wrote into ``table``, as rows of each run's next batch."""
        return wh.read_batches(table, list(rows[table])).withColumn("batch_id", F.col("batch_id") + 1)

    judged = layers.judged_lines(delivery.lines([r.file_name for r in plan]).join(runs.select(
        "file_name", F.col("load_seq").alias("_file_seq"), "batch_id"), "file_name"))
    write("raw_airline_data", layers.raw_rows(judged))
    write("rejected_rows", layers.reject_rows(judged, "batch_id"))
    write("loaded_files", layers.file_records(runs, layers.file_contents(judged), "batch_id"))

    pending, merged = following("raw_airline_data"), []
    for source, table, key, attrs in zip(
            layers.silver_sources(pending, "batch_id"), layers.SILVER_TABLES,
            ("passenger_id", "airport_name"), (schemas.PASSENGER_ATTRS, schemas.AIRPORT_COLS[1:])):
        found = written(outcomes(source, key, attrs), "outcomes", CODEC)
        merged.append(per_batch(found))
        write(table, upsert_changes(found, ["batch_id", key, *attrs]))
    write("staging_flight_bookings", layers.silver_bookings(pending, "batch_id"))
    merged.append(rows["staging_flight_bookings"])

    issued, inserted = {}, F.col("change_action") == "INSERT"
    passengers, issued["dim_passengers"], count = upsert_dimension(
        wh, "dim_passengers", last, following("staging_passengers").where(inserted).select(
            "batch_id", "passenger_id", "nationality",
            full_name(F.col("first_name"), F.col("last_name")).alias("full_name")),
        "passenger_id", "passenger_key", ["full_name", "nationality"])
    note("dim_passengers", count)
    airports, issued["dim_airports"], count = upsert_dimension(
        wh, "dim_airports", last, following("staging_airports").where(inserted), "airport_name",
        "airport_key", ["country_name", "continent"])
    note("dim_airports", count)
    # Airports first: the many bookings then travel to their passengers with keys, not names.
    bookings = following("staging_flight_bookings").join(airports, "airport_name").join(
        passengers, "passenger_id")
    write("fact_bookings", layers.new_facts(bookings, ["batch_id", "_file_seq", "line_no"], 0))
    issued["fact_bookings"] = rows["fact_bookings"]
    counts = running_metrics(wh.read_batches("fact_bookings", list(rows["fact_bookings"])), last)
    if metrics_null_keys == "insert":
        write("agg_daily_booking_metrics", inserted_metrics(counts, runs, last))
    else:
        note("agg_daily_booking_metrics", wh.write_snapshots(
            "agg_daily_booking_metrics", counts, [BATCHES * i for i in range(1, len(plan) + 1)], last))

    audit = []
    for i, r in enumerate(plan, 1):
        entries = [(BATCHES * i - 1, name, count.get(BATCHES * i - 1, 0))
                   for name, count in zip(layers.SILVER_PROCS, merged)]
        entries.append((BATCHES * i, layers.GOLD_PROC, rows["fact_bookings"].get(BATCHES * i, 0)))
        audit += [(len(audit) + k, name, n, r.first_landed_at, b) for k, (b, name, n) in enumerate(entries, 1)]
    write("audit_log", small_table(wh.spark, audit, T.StructType(
        [*schemas.AUDIT_LOG.fields, T.StructField("batch_id", T.LongType())])))

    high = dict.fromkeys(issued, 0)
    with wh.transaction():
        for i, r in enumerate(plan, 1):
            run_id, gold = uuid.uuid4().hex, BATCHES * i
            high = {t: n + issued[t].get(gold, 0) for t, n in high.items()}
            for batch, layer, call, upto in ((gold - 2, "bronze", layers.LOAD, None),
                                             (gold - 1, "silver", layers.SILVER_CALL, gold - 2),
                                             (gold, "gold", layers.GOLD_CALL, gold - 1)):
                wh.commit(batch, layer, [t for t, count in rows.items() if batch in count],
                          r.first_landed_at, call, consumed_upto=upto, run_id=run_id,
                          note=r.file_name if layer == "bronze" else None,
                          key_high=high if layer == "gold" else None)
