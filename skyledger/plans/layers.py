"""The three layer jobs and the daily run.

* bronze: load every landed file once into the raw table, setting aside lines whose age
  does not type.
* silver: split the raw rows not yet processed into passengers and airports (upserted,
  latest row wins) and bookings (appended, departure date parsed leniently).
* gold: fold the silver changes not yet consumed into two type-1 dimensions with stable
  surrogate keys, an appended fact and the recounted daily metrics.

Each job writes its tables into its own batch and commits them together with its audit
rows. A daily run publishes the commits of all three at its end, so it either happens
completely or not at all; a retry after a failure redoes the same batches. ``on_write`` is called after every table write (useful to test that).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from skyledger import schemas
from skyledger.functions import age_accepted, typed_age, lenient_date, full_name, \
    moment, silver_status_message
from skyledger.operators.dedup import latest_per_key
from skyledger.operators.keys import assign_keys, max_key
from skyledger.operators.merge import classify, upsert_changes, INSERTED
from skyledger.sources.scratch import CODEC, small_table, written as stored
from skyledger.sources.stage import Delivery, csv_line, field_count
from skyledger.sources.tables import Warehouse

Hook = Callable[[str], None] | None

SILVER_PROCS = ("process_silver_layer:passengers", "process_silver_layer:airports",
                "process_silver_layer:bookings")
GOLD_PROC = "process_gold_layer"
LOAD = "CALL raw.load_raw_data()"
SILVER_CALL, GOLD_CALL = "CALL staging.process_silver_layer()", "CALL core.process_gold_layer()"
SILVER_TABLES = ("staging_passengers", "staging_airports", "staging_flight_bookings")
#: Why a delivered line is set aside.
TOO_FEW, TOO_MANY, BAD_AGE = "too few fields", "too many fields", "age is not an integer"


@dataclass
class RunResult:
    layer: str
    batch_id: int
    counts: dict = field(default_factory=dict)
    message: str = ""


def _after_write(hook: Hook, table: str) -> None:
    if hook is not None:
        hook(table)


def _count_written(wh: Warehouse, table: str, batch_id: int) -> int:
    """Rows just written to a batch partition; Parquet answers from file footers."""
    return wh.spark.read.parquet(wh.partition_path(table, batch_id)).count()


def _audit_rows(wh: Warehouse, batch_id: int, entries: list[tuple[str, int]],
                clock: dt.datetime) -> DataFrame:
    first = max_key(wh.read("audit_log"), "log_id")
    rows = [(first + i + 1, name, int(n), clock) for i, (name, n) in enumerate(entries)]
    return small_table(wh.spark, rows, schemas.AUDIT_LOG)


# ---- bronze ------------------------------------------------------------------------------

def load_bronze(wh: Warehouse, delivery: Delivery, clock: dt.datetime,
                only_files: list[str] | None = None, on_write: Hook = None,
                run_id: str | None = None) -> RunResult:
    """Load the files landed by ``clock`` that were never loaded, in landing order."""
    loaded = wh.read("loaded_files").select("file_name")
    landed = (delivery.listing().where(F.col("landed_at") <= moment(clock))
              .groupBy("file_name").agg(F.min("landed_at").alias("landed_at")))
    if only_files is not None:
        landed = landed.where(F.col("file_name").isin(only_files))
    # The new-file list is stage metadata (a few files per run), so it comes to the
    # driver: it names the paths to read.
    new_files = [(r.file_name, r.landed_at) for r in
                 landed.join(loaded, "file_name", "left_anti")
                 .orderBy("landed_at", "file_name").collect()]
    if not new_files:
        # Nothing landed since the last load: record the run, write no table.
        wh.commit(wh.next_batch_id(), "bronze", [], clock, LOAD,
                  note="", run_id=run_id)
        return RunResult("bronze", 0, {"files": 0})
    lines = delivery.lines([name for name, _ in new_files])
    return write_bronze(wh, new_files, lines, clock, on_write, run_id=run_id)


def load_outcome(wh: Warehouse) -> DataFrame:
    """Per loaded file: its lines, those loaded, those set aside by reason, and the first of these.
    Files of a header alone have zeros."""
    of = lambda reason: F.count_if(F.col("reason") == reason)
    aside = wh.read("rejected_rows").groupBy("file_name").agg(
        of(TOO_FEW).alias("short_rows"), of(TOO_MANY).alias("long_rows"),
        of(BAD_AGE).alias("bad_age_rows"), F.min("line_no").alias("first_rejected_line"))
    kept = wh.read("raw_airline_data").groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded_rows"))
    counts = ["loaded_rows", "short_rows", "long_rows", "bad_age_rows"]
    return (wh.read("loaded_files").join(kept, "file_name", "left").join(aside, "file_name", "left")
            .select("file_name", "data_rows", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                    "first_rejected_line"))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines with ``_accepted``: whether they have the layout's fields and their age types."""
    if "misread" not in lines.columns:
        lines = lines.withColumn("misread", F.lit(None).cast("string"))
    return lines.withColumn("_accepted", F.col("misread").isNull() & age_accepted(F.col("age")))


def raw_rows(judged: DataFrame) -> DataFrame:
    return judged.where("_accepted").withColumn("age", typed_age(F.col("age")))


def reject_rows(judged: DataFrame, *more: str) -> DataFrame:
    """The lines set aside, with the reason and their text, and ``more`` columns."""
    return judged.where(~F.col("_accepted")).select(
        *more, "file_name", "line_no", F.col("age").alias("raw_age"),
        F.when(F.col("misread").isNull(), BAD_AGE)
        .when(field_count(F.col("misread")) < len(schemas.FEED_FIELDS), TOO_FEW)
        .otherwise(TOO_MANY).alias("reason"),
        F.coalesce("misread", csv_line()).alias("line_text"))


def file_contents(judged: DataFrame) -> DataFrame:
    """Per file with lines: their number and a hash of all of them, to tell changed content."""
    fields = [F.coalesce(c, F.lit("\0")) for c in (*schemas.FEED_FIELDS, "misread")]
    return judged.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"), F.bit_xor(
        F.xxhash64("line_no", *fields)).alias("content_hash"))


def file_records(files: DataFrame, contents: DataFrame, *more: str) -> DataFrame:
    """What ``loaded_files`` holds of ``files``; those of a header alone have no lines."""
    zero = F.lit(0).cast("long")
    return files.join(contents, "file_name", "left").select(
        *more, "file_name", "load_seq", "landed_at",
        *[F.coalesce(c, zero).alias(c) for c in ("data_rows", "content_hash")])


def write_bronze(wh: Warehouse, new_files: list, lines: DataFrame, clock: dt.datetime,
                 on_write: Hook = None, run_id: str | None = None,
                 source_epoch: int | None = None) -> RunResult:
    """Type the delivered ``lines`` of ``new_files`` ((name, landed_at) in load order) and
    commit raw rows, rejects and the loaded-file records as one batch."""
    spark = wh.spark
    batch = wh.next_batch_id()
    last_seq = max_key(wh.read("loaded_files"), "load_seq")
    files = small_table(
        spark, [(name, last_seq + i + 1, landed) for i, (name, landed) in enumerate(new_files)],
        "file_name string, _file_seq bigint, landed_at timestamp_ntz")
    # The list of files goes to the lines, which thus stay where they are.
    typed = judged_lines(lines.join(F.broadcast(files.drop("landed_at")), "file_name"))
    parsed = "misread" in lines.columns
    if parsed:  # from text: costs more than keeping the lines for the three writes
        typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.write("raw_airline_data", batch, raw_rows(typed))
        _after_write(on_write, "raw_airline_data")
        wh.write("rejected_rows", batch, reject_rows(typed))
        _after_write(on_write, "rejected_rows")
        wh.write("loaded_files", batch, file_records(
            files.withColumnRenamed("_file_seq", "load_seq"), file_contents(typed)))
        _after_write(on_write, "loaded_files")
    finally:
        if parsed:
            typed.unpersist()
    names = [name for name, _ in new_files]
    wh.commit(batch, "bronze", ["raw_airline_data", "rejected_rows", "loaded_files"], clock,
              LOAD, note=",".join(names), run_id=run_id,
              source_epoch=source_epoch)
    return RunResult("bronze", batch, {"files": len(names)})


# ---- silver ------------------------------------------------------------------------------

def _airport_rows(df: DataFrame, *more: str) -> DataFrame:
    return df.select(*more, "airport_name", F.col("airport_country_code").alias("country_code"),
                     "country_name", F.col("airport_continent").alias("continent"),
                     "_file_seq", "line_no")


def silver_sources(pending: DataFrame, *by: str) -> tuple[DataFrame, DataFrame]:
    """Merge sources of one silver run: per key, the values of its last row in load order. ``by``
    tells the runs apart if the rows are of several."""
    named = pending.where(F.col("passenger_id").isNotNull())
    if by:
        # Hardly two rows of a passenger are of the same run, so they are not merged where they
        # lie first, but go at once to where the passenger's runs are compared.
        named = named.select(*by, *schemas.PASSENGER_COLS, "_file_seq", "line_no").repartition("passenger_id")
    passengers = latest_per_key(named, ["passenger_id", *by], ["_file_seq", "line_no"],
                                schemas.PASSENGER_ATTRS)
    airports = latest_per_key(_airport_rows(pending.where(F.col("airport_name").isNotNull()), *by),
                              [*by, "airport_name"], ["_file_seq", "line_no"],
                              schemas.AIRPORT_COLS[1:])
    return passengers, airports


def silver_bookings(pending: DataFrame, *more: str) -> DataFrame:
    """Every raw row with a passenger, departure date parsed, repeats kept."""
    return pending.where(F.col("passenger_id").isNotNull()).select(
        *more, "file_name", "line_no", "passenger_id", "airport_name",
        lenient_date(F.col("departure_date")).alias("departure_date"),
        "flight_status", "ticket_type", "_file_seq")


def process_silver(wh: Warehouse, clock: dt.datetime, on_write: Hook = None,
                   run_id: str | None = None) -> RunResult:
    """Split pending raw rows into the three silver tables in one commit."""
    batch = wh.next_batch_id()
    after = wh.consumed_upto("silver")
    raw_batches = wh.committed_batches("raw_airline_data", after_batch=after)
    written = []
    if not raw_batches:
        # Nothing pending (known from the run log alone): only the audit rows are written.
        counts = {"passengers": 0, "airports": 0, "bookings": 0}
        return _finish_silver(wh, batch, counts, written, clock, on_write, after, run_id)
    # Committed batches don't change, so each entity reads just its own columns of them.
    pending, counts = wh.read_batches("raw_airline_data", raw_batches), {}
    src_p, src_a = silver_sources(pending)
    for name, src, keys, attrs, cols in (
            ("passengers", src_p, ["passenger_id"], schemas.PASSENGER_ATTRS,
             schemas.PASSENGER_COLS),
            ("airports", src_a, ["airport_name"], schemas.AIRPORT_COLS[1:],
             schemas.AIRPORT_COLS)):
        # Stored, its size is known: of the target, only its keys are then read further.
        table, src = f"staging_{name}", stored(src, f"new-{name}", CODEC)
        counts[name] = src.count()
        classified = classify(wh.read(table, only=src.select(*keys)), src, keys, attrs)
        wh.write(table, batch, upsert_changes(classified, cols))
        written.append(table)
        _after_write(on_write, table)
    wh.write("staging_flight_bookings", batch, silver_bookings(pending))
    counts["bookings"] = _count_written(wh, "staging_flight_bookings", batch)
    written.append("staging_flight_bookings")
    _after_write(on_write, "staging_flight_bookings")
    return _finish_silver(wh, batch, counts, written, clock, on_write, max(raw_batches), run_id)


def _finish_silver(wh: Warehouse, batch: int, counts: dict, written: list[str],
                   clock: dt.datetime, on_write: Hook, consumed: int,
                   run_id: str | None) -> RunResult:
    """Audit rows, then the commit that makes the silver batch visible."""
    entries = list(zip(SILVER_PROCS, (counts["passengers"], counts["airports"],
                                      counts["bookings"])))
    wh.write("audit_log", batch, _audit_rows(wh, batch, entries, clock))
    _after_write(on_write, "audit_log")
    wh.commit(batch, "silver", written + ["audit_log"], clock,
              SILVER_CALL, consumed_upto=consumed, run_id=run_id)
    msg = silver_status_message(counts["passengers"], counts["airports"], counts["bookings"])
    return RunResult("silver", batch, counts, msg)


# ---- gold --------------------------------------------------------------------------------

def insert_images(changes: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose inserts outnumber their deletes among ``changes``, with the latest batch
    that inserted them as ``_inserted_in``. Deletes never travel further."""
    net = changes.groupBy(*cols).agg(
        F.sum(F.when(F.col("change_action") == "INSERT", 1).otherwise(-1)).alias("_net"),
        F.max(F.when(F.col("change_action") == "INSERT", F.col("batch_id"))).alias("_inserted_in"))
    return net.where(F.col("_net") > 0).drop("_net")


def pending_images(wh: Warehouse, table: str) -> DataFrame:
    """Rows of a silver table inserted, net of deletes, that gold has not read yet, with the latest
    batch that inserted them as ``_inserted_in``."""
    after, cols = wh.consumed_upto("gold"), wh.tables[table][0].names
    changes = wh.history(table, after_batch=after)
    if wh.only_first(table, wh.committed_batches(table, after_batch=after)):
        return changes.select(*cols, F.col("batch_id").alias("_inserted_in"))
    return insert_images(changes, cols)


def pending_passengers(wh: Warehouse) -> DataFrame:
    """Passenger rows inserted, net of deletes, that gold has not read yet."""
    return pending_images(wh, "staging_passengers")


def upsert_dimension(wh: Warehouse, table: str, batch: int, images: DataFrame,
                      natural: str, key: str, attrs: list[str], by: tuple[str, ...] = ()) -> int:
    """Type-1 upsert: matched rows take the new attributes and keep their key; new rows
    get keys above every key ever issued, in the order of ``by`` (columns of ``images`` that are
    equal within a natural key), then of the natural key. Returns the largest key
    issued so far, for the commit to record."""
    src = stored(latest_per_key(images, [natural], ["_inserted_in"] + attrs, [*attrs, *by]), "images", CODEC)
    cols = [key, natural] + attrs
    classified = classify(wh.read(table, only=src.select(natural)), src, [natural], attrs,
                          carry_cols=[key])
    issued = wh.issued_key(table, key)
    fresh = assign_keys(classified.where(F.col("_outcome") == INSERTED), key, [*by, natural], issued)
    kept = (classified.where(F.col("_outcome") != INSERTED)
            .withColumn(key, F.col(f"_old_{key}")))
    wh.write(table, batch, upsert_changes(fresh.unionByName(kept), cols))
    # Only this batch's partition is read back: the new keys are all above ``issued``.
    return max(issued, max_key(wh.spark.read.parquet(wh.partition_path(table, batch)), key))


def read_with(wh: Warehouse, table: str, batch: int, staged=None) -> DataFrame:
    """A table as committed plus the batch this run has staged for it (when ``staged``,
    the tables this run wrote, is given and names it)."""
    cols = [f.name for f in wh.tables[table][0].fields]
    batches = wh.committed_batches(table)
    if staged is None or table in staged:
        batches = batches + [batch]
    if wh.kind(table) == "append":
        return wh.read_batches(table, batches).select(*cols)
    return wh.current(table, batches)


def refresh_metrics(current: DataFrame, fact: DataFrame, clock: dt.datetime, batch: int,
                    null_keys: str = "match") -> DataFrame:
    """Recount the whole fact per (date, status, ticket type) and upsert the counts.

    Matched groups take the new count and the run's stamp; new groups are inserted; no
    group is removed. ``null_keys="match"`` matches NULL to NULL (one row per group);
    ``"insert"`` compares with plain equality as the original recipe does, so a group
    with a NULL column never matches and is inserted again on every run.
    """
    keys = schemas.METRIC_KEYS
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_bookings"))
    stamped = counts.select(*keys, "total_bookings",
                            moment(clock).alias("last_updated"),
                            F.lit(batch).cast("long").alias("_written_batch"))
    cur = current.select(*[F.col(k).alias(f"_t_{k}") for k in keys],
                         *[F.col(c) .alias(f"_t_{c}")
                           for c in ("total_bookings", "last_updated", "_written_batch")])
    cond = None
    for k in keys:
        part = (stamped[k].eqNullSafe(cur[f"_t_{k}"]) if null_keys == "match"
                else stamped[k] == cur[f"_t_{k}"])
        cond = part if cond is None else cond & part
    joined = stamped.join(cur, cond, "full_outer")
    has_new = F.col("total_bookings").isNotNull()
    out = [F.when(has_new, F.col(k)).otherwise(F.col(f"_t_{k}")).alias(k) for k in keys]
    out += [F.when(has_new, F.col(c)).otherwise(F.col(f"_t_{c}")).alias(c)
            for c in ("total_bookings", "last_updated", "_written_batch")]
    return joined.select(*out)


def add_new_counts(current: DataFrame, new_fact: DataFrame, clock: dt.datetime,
                   batch: int) -> DataFrame:
    """The recount of :func:`refresh_metrics` (NULL matching NULL) for a fact that only
    grows: ``current`` counted the fact up to its batch, so adding the counts of the fact
    rows written since gives every group's whole count. Each group is restamped, as a
    recount restamps it. The work grows with the new rows, not with the whole fact; each
    task sums its rows per group before the shuffle, so a hot group costs one partial
    row per task."""
    keys = schemas.METRIC_KEYS
    rows = (current.select(*keys, F.col("total_bookings").alias("_n"))
            .unionByName(new_fact.select(*keys, F.lit(1).cast("long").alias("_n"))))
    return (rows.groupBy(*keys).agg(F.sum("_n").cast("long").alias("total_bookings"))
            .withColumn("last_updated", moment(clock))
            .withColumn("_written_batch", F.lit(batch).cast("long")))


def _fact_since_metrics(wh: Warehouse, batch: int, staged: list[str]) -> DataFrame:
    """Fact rows the last committed metrics snapshot has not counted: fact batches
    committed after it, and this run's batch when it wrote one."""
    last = max(wh.committed_batches("agg_daily_booking_metrics"), default=0)
    batches = wh.committed_batches("fact_bookings", after_batch=last)
    if "fact_bookings" in staged:
        batches = batches + [batch]
    return wh.read_batches("fact_bookings", batches)


def process_gold(wh: Warehouse, clock: dt.datetime, on_write: Hook = None,
                 metrics_null_keys: str = "match", run_id: str | None = None) -> RunResult:
    """Dimensions, then fact, then metrics, then the audit row, in one commit."""
    batch = wh.next_batch_id()
    after = wh.consumed_upto("gold")
    # Deletes and restores change silver tables too, outside a silver run.
    silver_upto = max((b for t in SILVER_TABLES for b in wh.committed_batches(t)), default=after)
    written, added, key_high = [], 0, {}
    pending = silver_upto > after
    if pending:
        added, key_high = _gold_changes(wh, batch, after, on_write)
        written = ["dim_passengers", "dim_airports", "fact_bookings"]
    # Every run recounts the whole fact and restamps every group, pending changes or not.
    # With NULL matching NULL, the recount is the last snapshot plus the new fact rows.
    current = wh.read("agg_daily_booking_metrics")
    if metrics_null_keys == "match":
        metrics = add_new_counts(current, _fact_since_metrics(wh, batch, written), clock, batch)
    else:
        metrics = refresh_metrics(current, read_with(wh, "fact_bookings", batch, written),
                                  clock, batch, metrics_null_keys)
    wh.write("agg_daily_booking_metrics", batch, metrics)
    _after_write(on_write, "agg_daily_booking_metrics")
    wh.write("audit_log", batch, _audit_rows(wh, batch, [(GOLD_PROC, added)], clock))
    _after_write(on_write, "audit_log")
    wh.commit(batch, "gold", written + ["agg_daily_booking_metrics", "audit_log"], clock,
              GOLD_CALL, consumed_upto=silver_upto, run_id=run_id,
              key_high=key_high)
    return RunResult("gold", batch, {"fact_rows_added": added},
                     f"Gold OK — fact rows added: {added}")


def new_facts(resolved: DataFrame, order: list[str], after: int) -> DataFrame:
    """Fact rows of bookings whose dimension keys are found, numbered from ``after`` in ``order``.
    Only what the fact keeps is sorted, not the texts that the keys were found by."""
    return assign_keys(resolved.select(*dict.fromkeys(
        ["passenger_key", "airport_key", *schemas.METRIC_KEYS, "_file_seq", *order])),
        "booking_key", order, after)


def _gold_changes(wh: Warehouse, batch: int, after: int,
                  on_write: Hook) -> tuple[int, dict[str, int]]:
    """Fold silver changes after batch ``after`` into both dimensions and the fact;
    returns the fact rows added and the largest key issued per table."""
    p_rows = pending_passengers(wh).select(
        "passenger_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "nationality", "_inserted_in")
    high_p = upsert_dimension(wh, "dim_passengers", batch, p_rows, "passenger_id",
                              "passenger_key", ["full_name", "nationality"])
    _after_write(on_write, "dim_passengers")
    a_rows = pending_images(wh, "staging_airports").select("airport_name", "country_name", "continent", "_inserted_in")
    high_a = upsert_dimension(wh, "dim_airports", batch, a_rows, "airport_name",
                              "airport_key", ["country_name", "continent"])
    _after_write(on_write, "dim_airports")

    # New bookings are looked up in the dimensions as this run just left them.
    bookings = (wh.history("staging_flight_bookings", after_batch=after)
                .where(F.col("airport_name").isNotNull()))
    dim_p = read_with(wh, "dim_passengers", batch).select("passenger_id", "passenger_key")
    dim_a = read_with(wh, "dim_airports", batch).select("airport_name", "airport_key")
    # Airports first: the many bookings then travel to their passengers with keys, not names.
    resolved = bookings.join(dim_a, "airport_name").join(dim_p, "passenger_id")
    issued = wh.issued_key("fact_bookings", "booking_key")
    fact_new = new_facts(resolved, ["batch_id", "_file_seq", "line_no"], issued)
    wh.write("fact_bookings", batch, fact_new)
    _after_write(on_write, "fact_bookings")
    added = _count_written(wh, "fact_bookings", batch)
    resolvable = fact_new.count()  # of the stored rows that were numbered, not by another join
    if added != resolvable:
        raise RuntimeError(f"fact_bookings: {added} rows written, {resolvable} bookings resolve")
    # Fact keys are dense: this batch issued issued + 1 .. issued + added.
    return added, {"dim_passengers": high_p, "dim_airports": high_a,
                   "fact_bookings": issued + added}


# ---- daily run -----------------------------------------------------------------------------

# Change batches a table gathers before a daily run compacts it.
COMPACT_EVERY = 30

def daily_run(wh: Warehouse, delivery: Delivery, clock: dt.datetime,
              only_files: list[str] | None = None, on_write: Hook = None,
              metrics_null_keys: str = "match", run_id: str | None = None,
              compact_every: int | None = COMPACT_EVERY) -> list[RunResult]:
    """Bronze, silver and gold in order over everything pending, then compaction of the
    change tables that gathered ``compact_every`` batches (None: never).

    The first failing layer stops the run (its exception propagates), and readers see the
    tables as before the run, without audit rows of it. Calling again redoes it; once a run
    is published, calling with its ``run_id`` again does nothing. A new ``run_id`` (the
    default) is a new run, even with nothing pending.
    """
    run_id = run_id or uuid.uuid4().hex
    steps = (("bronze", lambda: load_bronze(wh, delivery, clock, only_files, on_write, run_id)),
             ("silver", lambda: process_silver(wh, clock, on_write, run_id)),
             ("gold", lambda: process_gold(wh, clock, on_write, metrics_null_keys, run_id)))
    with wh.transaction():
        results = [step() for layer, step in steps if not wh.layer_done(layer, run_id)]
    if compact_every is not None:
        compact_tables(wh, clock, compact_every)
    return results


def compact_tables(wh: Warehouse, clock: dt.datetime, every: int) -> list[str]:
    """Compact each change table with at least ``every`` committed batches after its last
    compaction, so reading its current state stays one pass over a bounded number of
    batches. Returns the tables compacted."""
    done = []
    with wh.transaction():
        for table in wh.table_names():
            if wh.kind(table) != "changes":
                continue
            last = max(wh.compactions(table), default=0)
            if len(wh.committed_batches(table, after_batch=last)) >= every:
                wh.compact(table, clock)
                done.append(table)
    return done


def load_plan_rows(delivery: Delivery) -> list:
    """The stage's files in load order (one row per file: stage metadata, not data)."""
    from skyledger.sources.stage import file_load_plan
    return file_load_plan(delivery.listing()).orderBy("load_seq").collect()


def replay_per_file(wh: Warehouse, delivery: Delivery, on_write: Hook = None,
                    metrics_null_keys: str = "match", upto_seq: int | None = None,
                    compact_every: int | None = COMPACT_EVERY) -> list:
    """One daily run per landed file in load order, each run's clock its landing time.
    Returns the plan rows that were run. On a new warehouse all runs are worked through together."""
    from skyledger.plans import replay
    plan = load_plan_rows(delivery)
    if upto_seq is not None:
        plan = [r for r in plan if r.load_seq <= upto_seq]
    if plan and not wh.log_rows():
        replay.run_all(wh, delivery, plan, on_write, metrics_null_keys)
        if compact_every is not None:
            compact_tables(wh, plan[-1].first_landed_at, compact_every)
        return plan
    for i, row in enumerate(plan):
        daily_run(wh, delivery, row.first_landed_at,
                  only_files=[r.file_name for r in plan[:i + 1]], on_write=on_write,
                  metrics_null_keys=metrics_null_keys, compact_every=compact_every)
    return plan


TABLE_ORDER = ["raw_airline_data", "rejected_rows", "staging_passengers", "staging_airports",
               "staging_flight_bookings", "dim_passengers", "dim_airports", "fact_bookings",
               "agg_daily_booking_metrics", "audit_log"]


def table_sizes(wh: Warehouse, tables: list[str] = TABLE_ORDER) -> DataFrame:
    """One row per table with its current row count."""
    frames = [wh.read(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), F.col("row_count").cast("long"))
              for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
