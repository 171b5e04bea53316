"""Getting passengers back after a bad statement or a lost table.

The change log is loaded into a warehouse's silver passenger table. What is restored is written
into that table as new changes, and gold reads it from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.functions import moment
from skyledger.plans import layers
from skyledger.plans.history import TIME, last_successful_delete, passenger_log, statement, statements
from skyledger.plans.inputs import new_warehouse
from skyledger.plans.warehouse import restore_deleted_passengers
from skyledger.sources.tables import Warehouse

TABLE = "staging_passengers"


def load_changes(wh: Warehouse, changes: DataFrame, clock: dt.datetime, text: str) -> None:
    """Commit change rows as one batch of the silver passenger table."""
    batch = wh.next_batch_id()
    wh.write(TABLE, batch, changes)
    wh.commit(batch, "statement", [TABLE], clock, text)


def with_copies(wh: Warehouse) -> DataFrame:
    """The silver passengers as they are now, with how often each row is there."""
    return wh.state(TABLE, wh.committed_batches(TABLE))


def warehouse_after_statement(spark: SparkSession, data_dir: str, q: str | None = None) -> Warehouse:
    """A warehouse whose silver passengers are as statement ``q`` (default: the last successful
    delete on them) left them. Gold has read what came before it."""
    log, stmt = passenger_log(spark, data_dir), statement(spark, data_dir, q)
    done = log.where(F.col("query_id") == stmt.query_id).agg(F.max(TIME)).first()[0]
    if done is None:
        raise LookupError(f"statement {stmt.query_id} changed no passenger row")
    wh, start = new_warehouse(spark), moment(stmt.start_time)
    load_changes(wh, log.where(F.col(TIME) < start), stmt.start_time, "changes before the statement")
    layers.process_gold(wh, stmt.start_time)
    load_changes(wh, log.where((F.col(TIME) >= start) & (F.col(TIME) <= moment(done))), done,
                 f"statement {stmt.query_id}")
    return wh


def restore_deleted(spark: SparkSession, data_dir: str, q: str | None = None) -> DataFrame:
    """The silver passengers after the rows that statement ``q`` removed are put back into them.
    Passengers that survived it stay single."""
    wh = warehouse_after_statement(spark, data_dir, q)
    restore_deleted_passengers(wh, wh.commits(TABLE)[-1].commit_time, "statement %")
    return with_copies(wh)


def bad_delete_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last successful delete on the silver passengers, put back what it removed, and
    pass the restored rows on to gold, which kept those passengers throughout."""
    found = last_successful_delete(statements(spark, data_dir))
    wh = warehouse_after_statement(spark, data_dir, found.query_id)
    clock = wh.commits(TABLE)[-1].commit_time
    restore_deleted_passengers(wh, clock, f"statement {found.query_id}")
    layers.process_gold(wh, clock)
    return with_copies(wh)


def recover_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost silver passenger table under its name, in a warehouse that has none, from
    its change log as of the last commit."""
    log, wh = passenger_log(spark, data_dir), new_warehouse(spark)
    load_changes(wh, log, log.agg(F.max(TIME)).first()[0], f"rebuild {TABLE}")
    return with_copies(wh)
