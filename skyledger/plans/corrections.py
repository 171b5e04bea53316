"""Corrections of what is already loaded: a file taken back or delivered anew, a cleaning rule
changed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from string import ascii_uppercase as UPPER

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger import schemas
from skyledger.functions import full_name, moment
from skyledger.operators.keys import assign_keys, max_key
from skyledger.operators.merge import INSERTED, classify, delete_changes, upsert_changes
from skyledger.plans import layers
from skyledger.plans.inputs import delivery, feed, last_landing, listing, new_warehouse
from skyledger.sources.scratch import written
from skyledger.sources.stage import Delivery, file_load_plan
from skyledger.sources.tables import Warehouse

REPORTED = [t for t in layers.TABLE_ORDER if t != "audit_log"]


def _without(wh: Warehouse, table: str, batch: int, of_files: Column,
             instead: DataFrame | None = None) -> list[int]:
    """Write the batches of an append table that hold rows of the files again, with the rows
    ``instead`` of those. Returns the batches that are thereby replaced; most often the files' own."""
    held = [r.batch_id for r in wh.history(table).where(of_files).select("batch_id").distinct().collect()]
    rest = wh.read_batches(table, held).where(~of_files)
    wh.write(table, batch, rest if instead is None else rest.unionByName(instead, allowMissingColumns=True))
    return held


def _restate(wh: Warehouse, table: str, batch: int, named: DataFrame, left: DataFrame,
             attrs: list[str], key: str | None = None, new: DataFrame | None = None) -> None:
    """Give the entities ``named`` the attributes in ``left``, what the files now last say; those that
    no file names go. Entities that the table lacks are added if they are among ``new``, under new
    keys; others were deleted before and stay away."""
    natural, carry = named.columns[0], [key] if key else []
    target = wh.read(table, only=named)
    found = classify(target, left, [natural], attrs, carry_cols=carry)
    kept = found.where(F.col("_outcome") != INSERTED).withColumns({c: F.col(f"_old_{c}") for c in carry})
    if new is not None:
        fresh = found.where(F.col("_outcome") == INSERTED).join(new, natural, "left_semi")
        kept = kept.unionByName(assign_keys(fresh, key, [natural], wh.issued_key(table, key)) if key else fresh)
    gone = target.join(left, natural, "left_anti")
    cols = [*carry, natural, *attrs]
    wh.write(table, batch, upsert_changes(kept, cols).unionByName(
        delete_changes(gone, F.lit(True), cols)))


def _replace_files(wh: Warehouse, files: dict[str, int], lines: DataFrame | None, clock: dt.datetime,
                   text: str, mark: str, on_write: layers.Hook) -> None:
    """Put ``lines`` (None: nothing) in the place of all that ``files`` (name to load position) brought
    to every table, inside an open transaction. What is still pending is processed first.

    The work grows with the batches that the files came in and with the deliveries that name their
    passengers and airports, not with the tables.
    """
    if wh.committed_batches("raw_airline_data", after_batch=wh.consumed_upto("silver")):
        layers.process_silver(wh, clock)
    if any(wh.committed_batches(t, after_batch=wh.consumed_upto("gold")) for t in layers.SILVER_TABLES):
        layers.process_gold(wh, clock)
    batch, of_files = wh.next_batch_id(), F.col("_file_seq").isin(list(files.values()))
    by_name = F.col("file_name").isin(list(files))
    raw = wh.read("raw_airline_data")
    old, others = raw.where(of_files), raw.where(~of_files)
    new = rejects = records = None
    if lines is not None:
        loaded = written(wh.read("loaded_files").where(by_name), "loaded")
        judged = layers.judged_lines(lines.join(loaded.select(
            "file_name", F.col("load_seq").alias("_file_seq")), "file_name"))
        new, rejects = written(layers.raw_rows(judged).select(*raw.columns), "new"), layers.reject_rows(judged)
        records = layers.file_records(loaded.select("file_name", "load_seq", "landed_at"),
                                      layers.file_contents(judged))
    names = lambda rows, c: rows.where(F.col(c).isNotNull()).select(c).distinct()
    now, touched = (others, old) if new is None else (others.union(new), old.union(new))
    sources, added = {}, {}
    for at, c in enumerate(("passenger_id", "airport_name")):
        keys = written(names(touched, c), c)
        sources[c] = keys, written(layers.silver_sources(now.join(keys, c, "left_semi"))[at], "sources")
        added[c] = None if new is None else names(new, c)
    keys, people = sources["passenger_id"]
    _restate(wh, "staging_passengers", batch, keys, people, schemas.PASSENGER_ATTRS, new=added["passenger_id"])
    _restate(wh, "dim_passengers", batch, keys, people.select(
        "passenger_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "nationality"), ["full_name", "nationality"], "passenger_key", added["passenger_id"])
    keys, airports = sources["airport_name"]
    _restate(wh, "staging_airports", batch, keys, airports, schemas.AIRPORT_COLS[1:], new=added["airport_name"])
    _restate(wh, "dim_airports", batch, keys, airports.select("airport_name", "country_name", "continent"),
             ["country_name", "continent"], "airport_key", added["airport_name"])
    fact = wh.read("fact_bookings")
    count = lambda rows, n: rows.select(*schemas.METRIC_KEYS, F.lit(n).cast("long").alias("total_bookings"))
    counts = wh.read("agg_daily_booking_metrics").select(*schemas.METRIC_KEYS, "total_bookings").union(
        count(fact.where(of_files), -1))
    bookings = facts = None
    if new is not None:
        bookings = layers.silver_bookings(new)
        resolved = bookings
        for table, c, key in (("dim_passengers", "passenger_id", "passenger_key"),
                              ("dim_airports", "airport_name", "airport_key")):
            resolved = resolved.join(layers.read_with(wh, table, batch).select(c, key), c)
        facts = written(layers.new_facts(resolved, ["_file_seq", "line_no"], wh.issued_key(
            "fact_bookings", "booking_key")).select(*fact.columns), "facts")
        counts = counts.union(count(facts, 1))
    counts = counts.groupBy(*schemas.METRIC_KEYS).agg(F.sum("total_bookings").alias("total_bookings"))
    wh.write("agg_daily_booking_metrics", batch, counts.where("total_bookings > 0").withColumns(
        {"last_updated": moment(clock), "_written_batch": F.lit(batch).cast("long")}))
    replaced = {
        "raw_airline_data": _without(wh, "raw_airline_data", batch, of_files, new),
        "rejected_rows": _without(wh, "rejected_rows", batch, by_name, rejects),
        "staging_flight_bookings": _without(wh, "staging_flight_bookings", batch, of_files, bookings),
        "fact_bookings": _without(wh, "fact_bookings", batch, of_files, facts)}
    if records is not None:
        replaced["loaded_files"] = _without(wh, "loaded_files", batch, by_name, records)
    if on_write is not None:
        on_write("fact_bookings")
    # The rewritten rows are nothing new to the layers above them.
    issued = {t: max(wh.issued_key(t, k), max_key(wh.read_batches(t, [batch]), k)) for t, k in (
        ("dim_passengers", "passenger_key"), ("dim_airports", "airport_key"),
        ("fact_bookings", "booking_key"))}
    bronze = [t for t in ("raw_airline_data", "rejected_rows", "loaded_files") if t in replaced]
    for layer, tables in (("bronze", bronze), ("silver", list(layers.SILVER_TABLES)),
                          ("gold", [*issued, "agg_daily_booking_metrics"])):
        wh.commit(batch, layer, tables, clock, text, note=mark, consumed_upto=batch, key_high=issued)
    _retire(wh, batch, replaced, clock, text)


def _withdrawn(wh: Warehouse, file_name: str) -> bool:
    return any(r.note == f"withdrew {file_name}" for r in wh.commits("raw_airline_data"))


def withdraw_file(wh: Warehouse, file_name: str, clock: dt.datetime,
                  on_write: layers.Hook = None) -> bool:
    """Back a loaded file out of every table, as if it had never landed, in one commit.

    Passengers and airports return to what another file last said of them, under their old
    keys. The file stays on record as loaded, so no later run loads it. Returns False, and changes
    nothing, if the file was withdrawn before.
    """
    if _withdrawn(wh, file_name):
        return False
    loaded = wh.read("loaded_files").where(F.col("file_name") == file_name).first()
    if loaded is None:
        raise LookupError(f"file {file_name} was never loaded")
    with wh.transaction():
        _replace_files(wh, {file_name: loaded.load_seq}, None, clock, f"withdraw {file_name}",
                       f"withdrew {file_name}", on_write)
    return True


def reload_changed_files(wh: Warehouse, files: Delivery, clock: dt.datetime,
                         on_write: layers.Hook = None) -> list[str]:
    """Load files again that were uploaded again under their old name with other content, in one
    commit, and return their names.

    Their new lines replace in every table what they brought before, at their old place in the load
    order. Passengers and airports that stay keep their keys; those that only the old lines named go.
    Only files uploaded since the last such run are read, and their lines are compared by a hash, so
    one uploaded again unchanged adds nothing. A withdrawn file stays away.
    """
    since = max((r.commit_time for r in wh.commits(layer="reload")), default=None)
    uploads = files.listing().where(F.col("landed_at") <= moment(clock)).groupBy("file_name").agg(
        F.max("landed_at").alias("_last"))
    again = wh.read("loaded_files").join(uploads, "file_name").where(
        F.col("_last") > (F.col("landed_at") if since is None else moment(since))).collect()
    again = {r.file_name: r for r in again if not _withdrawn(wh, r.file_name)}
    lines = written(files.lines(list(again)), "again")
    found = {r.file_name: r.content_hash for r in layers.file_contents(layers.judged_lines(lines)).collect()}
    changed = {n: r.load_seq for n, r in again.items() if found.get(n, 0) != r.content_hash}
    with wh.transaction():
        if changed:
            _replace_files(wh, changed, lines.where(F.col("file_name").isin(list(changed))), clock,
                           "reload changed files", "reloaded", on_write)
        wh.commit(wh.next_batch_id(), "reload", [], clock, "reload changed files")
    return sorted(changed)


def rebuild_from_raw(wh: Warehouse, clean: Callable[[DataFrame], DataFrame], clock: dt.datetime,
                     on_write: layers.Hook = None) -> None:
    """Make silver and gold anew from the raw table, each row passed through ``clean``, in one
    commit: until then readers see the old tables.

    Passengers and airports that stay keep their surrogate keys, and only those that differ are
    written. Bookings, fact and metrics are replaced as a whole. A passenger whom the new rule no
    longer names leaves silver; as after any delete, the dimension keeps them.
    """
    with wh.transaction():
        batch, old = wh.next_batch_id(), {t: wh.committed_batches(t) for t in (
            "staging_flight_bookings", "fact_bookings")}
        rows = clean(wh.read("raw_airline_data"))
        for table, source, attrs in zip(layers.SILVER_TABLES, layers.silver_sources(rows),
                                        (schemas.PASSENGER_ATTRS, schemas.AIRPORT_COLS[1:])):
            new, now, cols = written(source, "rebuilt"), wh.read(table), source.columns
            gone = now.join(new, cols[0], "left_anti")
            wh.write(table, batch, upsert_changes(classify(now, new, cols[:1], attrs), cols).unionByName(
                delete_changes(gone, F.lit(True), cols)))
        wh.write("staging_flight_bookings", batch, layers.silver_bookings(rows))
        # Gold starts over: it counts and keeps only what it reads from here on.
        wh.write("agg_daily_booking_metrics", batch, wh.read("agg_daily_booking_metrics").limit(0))
        text = "rebuild silver and gold"
        wh.commit(batch, "silver", list(layers.SILVER_TABLES), clock, text,
                  consumed_upto=max([*wh.committed_batches("raw_airline_data"), wh.consumed_upto("silver")]))
        wh.commit(batch, "rebuild", ["agg_daily_booking_metrics"], clock, text)
        _retire(wh, batch, old, clock, text)
        layers.process_gold(wh, clock, on_write)


def _retire(wh: Warehouse, batch: int, replaced: dict[str, list[int]], clock: dt.datetime,
            text: str) -> None:
    for table, batches in replaced.items():
        for old in batches:
            wh.commit(batch, "correction", [table], clock, text, event="RETIRE", note=str(old))


#: Flight statuses and ticket types.
SPELLINGS = ("On Time", "Delayed", "Cancelled", "Economy", "Business", "First")


def known_spellings(rows: DataFrame) -> DataFrame:
    """``rows`` with known flight statuses and ticket types written alike: those that differ only
    in ASCII case or in spaces around them. All other text stays."""
    def spelled(c: str) -> Column:
        plain = F.trim(F.translate(c, UPPER, UPPER.lower()))
        return F.coalesce(*[F.when(plain == k.lower(), k) for k in SPELLINGS], F.col(c))

    return rows.withColumns({c: spelled(c) for c in ("flight_status", "ticket_type")})


def moved_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily metrics that change when known statuses and ticket types are written alike and
    the warehouse is rebuilt from its raw table."""
    wh, clock, keys = new_warehouse(spark), last_landing(spark, data_dir), schemas.METRIC_KEYS
    layers.daily_run(wh, delivery(spark, data_dir), clock)
    counts = lambda before, after: wh.read("agg_daily_booking_metrics").select(
        *keys, (F.col("total_bookings") * before).alias("bookings_before"),
        (F.col("total_bookings") * after).alias("bookings_after"))
    old = counts(1, 0)
    rebuild_from_raw(wh, known_spellings, clock)
    return old.union(counts(0, 1)).groupBy(*keys).agg(
        F.sum("bookings_before").alias("bookings_before"), F.sum("bookings_after").alias(
            "bookings_after")).where("bookings_before != bookings_after")


def largest_file(spark: SparkSession, data_dir: str) -> str:
    """The file with the most delivered lines; of several, the one that loads first."""
    plan = file_load_plan(listing(spark, data_dir), feed(spark, data_dir))
    return plan.orderBy(F.desc("data_rows"), "load_seq").first().file_name


def sizes_around(wh: Warehouse, change: Callable[[], object]) -> DataFrame:
    """Rows of every table but the audit log before and after ``change`` is called."""
    sizes = lambda name: written(layers.table_sizes(wh, REPORTED), "sizes").withColumnRenamed(
        "row_count", name)
    before = sizes("rows_before")
    change()
    return before.join(sizes("rows_after"), "table_name")


def withdrawal_report(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Rows of every table before and after a file (default: the largest) is withdrawn from a
    warehouse that has loaded all."""
    wh, clock = new_warehouse(spark), last_landing(spark, data_dir)
    layers.daily_run(wh, delivery(spark, data_dir), clock)
    return sizes_around(wh, lambda: withdraw_file(wh, file_name or largest_file(spark, data_dir), clock))
