"""The shared folder of a session, copies of intermediate rows in it, and small tables."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T

#: How warehouse tables are stored: smaller than by Parquet's usual codec, for little more time.
CODEC = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster it must be set: a machine-local folder would vanish with its executor.
    A local-mode session without it (a test, a laptop) gets a fresh temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; warehouses need a shared folder")
        base = tempfile.mkdtemp(prefix="skyledger-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder under the shared checkpoint directory."""
    return f"{shared_dir(spark)}/skyledger-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str = "rows", codec: str | None = None) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later reads see the very same rows, whatever the plan that made them would do on a
    second run, and a lost executor costs no recomputation of what came before.
    """
    path = f"{scratch_root(df.sparkSession)}/{name}"
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A table of a few known rows. They are part of the plan: no task has to start Python to read
    them, and Spark knows their size."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names=schema.names), schema)
