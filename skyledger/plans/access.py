"""The secured bookings view and the reports built on the row policy."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger import schemas
from skyledger.operators.access import visible_to, ADMIN_ROLES
from skyledger.plans.inputs import last_landing, table, warehouse_after_daily_run, warehouse_after_silver
from skyledger.sources.tables import Warehouse

ROLE_VARIABLE = "skyledger_role"
SECURE_VIEW = "fact_bookings_secure_view"


def role_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "role_grants").select("role_name", "continent_access")


def with_continent(fact: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Fact rows with their airport's current continent (NULL when unknown). The airport
    dimension is small; Spark broadcasts it once it has measured it."""
    return (fact.join(dim_airports.select("airport_key", "continent"), "airport_key", "left")
            .select(*schemas.FACT_COLS, "continent"))


def bookings_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its airport's current continent."""
    wh = warehouse_after_daily_run(spark, data_dir)
    return with_continent(wh.read("fact_bookings"), wh.read("dim_airports"))


def row_access_policy(spark: SparkSession, data_dir: str,
                      role: str = "EURASIA_ANALYST") -> DataFrame:
    """Silver airports that ``role`` may see under the continent policy."""
    wh, _ = warehouse_after_silver(spark, data_dir)
    return visible_to(wh.read("staging_airports"), "continent",
                      role_grants(spark, data_dir), role)


def set_grants(wh: Warehouse, grants: DataFrame, clock: dt.datetime) -> None:
    """Replace the warehouse's grants (``role_name``, ``continent_access``) as a whole."""
    batch = wh.next_batch_id()
    wh.write("user_continents", batch, grants)
    wh.commit(batch, "access", ["user_continents"], clock, "INSERT OVERWRITE audit.user_continents")


def register_secure_view(wh: Warehouse, view: str = SECURE_VIEW) -> str:
    """Register the secured bookings view for SQL users, once for the life of a session.

    The view names the warehouse's folders, not their files: each query of it reads what is
    committed by then, the airports' current continents and the current grants. The caller's role
    is the session variable ``skyledger_role``, also read each time. The administrator role sees
    every row, other roles the rows of their granted continents.
    """
    spark = wh.spark
    table = lambda name: f"parquet.`{wh.root}/{name}`"
    committed = lambda name: f"""
        SELECT c.batch_id FROM {table('run_log')} c WHERE c.event = 'COMMIT' AND c.table_name = '{name}'
        AND NOT EXISTS (SELECT 1 FROM {table('run_log')} r WHERE r.event = 'RETIRE'
                        AND r.table_name = '{name}' AND r.note = CAST(c.batch_id AS STRING))"""
    admins = ", ".join(f"'{r}'" for r in ADMIN_ROLES)
    spark.sql(f"DECLARE OR REPLACE VARIABLE {ROLE_VARIABLE} STRING DEFAULT NULL")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {view} AS
        WITH airports AS (
            SELECT airport_key, airport_name, country_name, continent FROM {table('dim_airports')}
            WHERE batch_id IN ({committed('dim_airports')})
            GROUP BY airport_key, airport_name, country_name, continent
            HAVING sum(CASE change_action WHEN 'INSERT' THEN 1 ELSE -1 END) > 0
        ), bookings AS (
            SELECT {', '.join('f.' + c for c in schemas.FACT_COLS)}, a.continent
            FROM {table('fact_bookings')} f LEFT JOIN airports a ON f.airport_key = a.airport_key
            WHERE f.batch_id IN ({committed('fact_bookings')})
        )
        SELECT b.* FROM bookings b
        WHERE {ROLE_VARIABLE} IN ({admins}) OR EXISTS (
            SELECT 1 FROM {table('user_continents')} g
            WHERE g.batch_id = (SELECT max(batch_id) FROM ({committed('user_continents')}))
              AND g.role_name = {ROLE_VARIABLE} AND g.continent_access = b.continent)
    """)
    return view


def read_as(spark: SparkSession, view: str, role: str) -> DataFrame:
    """Read a secured view as ``role``."""
    spark.sql(f"SET VAR {ROLE_VARIABLE} = :role", args={"role": role})
    return spark.sql(f"SELECT * FROM {view}")


def secure_bookings_view(spark: SparkSession, data_dir: str, role: str = "EU_ANALYST"
                         ) -> DataFrame:
    """The secured view read as ``role``."""
    wh = warehouse_after_daily_run(spark, data_dir)
    set_grants(wh, role_grants(spark, data_dir), last_landing(spark, data_dir))
    return read_as(spark, register_secure_view(wh), role)


def secure_bookings_read(spark: SparkSession, data_dir: str, role: str = "EU_ANALYST"
                         ) -> DataFrame:
    """Bookings with natural keys and their airport's silver continent, as ``role`` sees
    them through the policy."""
    wh = warehouse_after_daily_run(spark, data_dir)
    rows = (wh.read("fact_bookings")
            .join(wh.read("dim_passengers").select("passenger_key", "passenger_id"),
                  "passenger_key")
            .join(wh.read("dim_airports").select("airport_key", "airport_name"), "airport_key")
            .join(wh.read("staging_airports").select("airport_name", "continent"),
                  "airport_name", "left")
            .select("passenger_id", "airport_name", "departure_date", "flight_status",
                    "ticket_type", "continent"))
    view = f"secure_bookings_{uuid.uuid4().hex[:12]}"
    visible_to(rows, "continent", role_grants(spark, data_dir), role).createOrReplaceTempView(view)
    return spark.table(view)


def known_roles(grants: DataFrame) -> DataFrame:
    """Every granted role name plus the administrator and a role with no grants."""
    extra = grants.sparkSession.createDataFrame([("ACCOUNTADMIN",), ("GUEST",)], "role_name string")
    return (grants.where(F.col("role_name").isNotNull()).select("role_name")
            .unionByName(extra).distinct())


def _role_continents(grants: DataFrame, roles: DataFrame, continents: DataFrame) -> DataFrame:
    """(role_name, continent) pairs a role may see among ``continents`` (column
    ``continent``): all of them for an administrator, granted ones for the rest."""
    admin = F.col("role_name").isin(list(ADMIN_ROLES))
    granted = (roles.where(~admin)
               .join(grants.where(F.col("continent_access").isNotNull()), "role_name")
               .join(continents, F.col("continent_access") == F.col("continent"))
               .select("role_name", "continent"))
    # Administrators see every continent.
    admins = None
    for r in ADMIN_ROLES:
        part = (roles.where(F.col("role_name") == F.lit(r)).select("role_name")
                .join(continents.select(F.lit(r).alias("role_name"), "continent"), "role_name"))
        admins = part if admins is None else admins.unionByName(part)
    return granted.unionByName(admins).distinct()


def visible_rows_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fact rows each known role can see. Rows are first counted per continent,
    so the role list multiplies only those counts, never the fact."""
    wh = warehouse_after_daily_run(spark, data_dir)
    grants = role_grants(spark, data_dir)
    roles = known_roles(grants)
    per_continent = with_continent(wh.read("fact_bookings"), wh.read("dim_airports")) \
        .groupBy("continent").agg(F.count(F.lit(1)).alias("_n"))
    seen = _role_continents(grants, roles,
                            per_continent.where(F.col("continent").isNotNull())
                            .select("continent"))
    total = per_continent.agg(F.sum("_n")).first()[0] or 0
    counted = (seen.join(per_continent, "continent").groupBy("role_name")
               .agg(F.sum("_n").alias("_v")))
    admin = F.col("role_name").isin(list(ADMIN_ROLES))
    return (roles.join(counted, "role_name", "left")
            .select("role_name", F.when(admin, F.lit(total))
                    .otherwise(F.coalesce("_v", F.lit(0))).cast("long").alias("visible_rows")))


def role_visible_continents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known role, the distinct silver-airport continents it can see."""
    wh, _ = warehouse_after_silver(spark, data_dir)
    grants = role_grants(spark, data_dir)
    continents = (wh.read("staging_airports").where(F.col("continent").isNotNull())
                  .select("continent").distinct())
    return _role_continents(grants, known_roles(grants), continents)


def continent_daily_metrics(spark: SparkSession, data_dir: str, role: str = "ACCOUNTADMIN"
                            ) -> DataFrame:
    """Daily booking counts per continent, status and ticket type that ``role`` may see."""
    rows = secure_bookings_view(spark, data_dir, role)
    return rows.groupBy("continent", *schemas.METRIC_KEYS).agg(
        F.count(F.lit(1)).alias("total_bookings"))
