"""Delivered booking files: the load plan and a positional CSV reader with line numbers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from skyledger import schemas
from skyledger.functions import age_accepted, typed_age

# How a delivered file is written: one header line, fields optionally double-quoted with
# inner quotes doubled, NULL as an empty unquoted field and "" as the empty string. A quoted
# field may hold line breaks, so a file is read by one task; it holds one delivery, not a table.
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "\\N", "multiLine": "true",
               "mode": "PERMISSIVE", "enforceSchema": "true",
               "columnNameOfCorruptRecord": "_misread"}


def misread() -> Column:
    """The text of a line of a CSV scan that has more or fewer fields than the layout, else NULL."""
    return F.col("_misread").alias("misread")


def field_count(line: Column) -> Column:
    """How many fields a delivered line has. Commas and line breaks inside quotes are part of
    their field; only a quote at a field's start opens one, and one never closed runs to the end."""
    bare = F.regexp_replace(line, r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"?', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1


def csv_line(fields: list[str] = schemas.FEED_FIELDS) -> Column:
    """The fields as a delivered file writes them: quoted with inner quotes doubled, NULL as
    nothing."""
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
              for c in fields]
    return F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in quoted])


def file_load_plan(listing: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One row per distinct file name in the stage listing.

    ``load_seq`` numbers the files 1, 2, ... by first upload time, ties by name; later
    uploads of a name count in ``uploads`` but never load again. ``data_rows`` counts the
    delivered lines of each file (0 for a header-only file) when ``lines`` is given. The
    listing has one row per upload, so the numbering window is over files, not rows.
    """
    files = listing.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"),
                                             F.count(F.lit(1)).alias("uploads"))
    order = Window.orderBy("first_landed_at", "file_name")
    plan = files.withColumn("load_seq", F.row_number().over(order).cast("long"))
    cols = ["file_name", "load_seq", "first_landed_at", "uploads"]
    if lines is not None:
        counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
        plan = (plan.join(counts, "file_name", "left")
                .withColumn("data_rows", F.coalesce("data_rows", F.lit(0)).cast("long")))
        cols.append("data_rows")
    return plan.select(*cols)


def csv_reader(spark: SparkSession, streaming: bool = False):
    """A reader bound to the delivered-file layout: 18 text fields by position, and the
    whole line in ``_misread`` if it has another number of fields."""
    reader = spark.readStream if streaming else spark.read
    layout = T.StructType([*schemas.FEED_TEXT.fields, T.StructField("_misread", T.StringType())])
    return reader.schema(layout).options(**CSV_OPTIONS)


def with_file_position(scan: DataFrame) -> DataFrame:
    """File name, split start and scan position of each line of a CSV scan; must be
    applied to the scan itself, before anything reorders its rows."""
    return scan.select(F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.monotonically_increasing_id().alias("_row"),
                       *schemas.FEED_FIELDS, misread())


def number_lines(positioned: DataFrame) -> DataFrame:
    """Turn scan positions into data line numbers (from 1) within each file.

    Every file split is read in order by one task, so a row's place inside its split is
    its ``_row`` minus the split's first ``_row``; rows of earlier splits of the same
    file come from a per-split count. The split table has one row per split, so the join
    never moves the data itself.
    """
    splits = positioned.groupBy("file_name", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (positioned.join(splits.select("file_name", "_split", "_first", "_before"),
                            ["file_name", "_split"])
            .select("file_name",
                    (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
                    *schemas.FEED_FIELDS, "misread"))


def read_delivered_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delivered CSV files by position, all 18 fields as text, with the file name
    and the data line number of each line (Spark's CSV source has no row index), and
    in ``misread`` the text of a line with another number of fields."""
    return number_lines(with_file_position(csv_reader(spark).csv(paths)))


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Raw-table rows: the lines whose age types, age as BIGINT."""
    return (lines.where(age_accepted(F.col("age")))
            .withColumn("age", typed_age(F.col("age"))))


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Quarantine rows: file, line and the age text that failed to type."""
    return (lines.where(~age_accepted(F.col("age")))
            .select("file_name", "line_no", F.col("age").alias("raw_age"),
                    F.lit("age is not an integer").alias("reason")))


class Delivery:
    """Where a warehouse's input comes from: the stage listing and the delivered lines.

    ``lines(files)`` returns the delivered lines (``file_name``, ``line_no`` and the 18
    text fields) of the named files only, so each run reads just what it loads. A text
    ``misread`` may come along: lines that have it are set aside.
    """

    def listing(self) -> DataFrame:
        raise NotImplementedError

    def lines(self, files: list[str]) -> DataFrame:
        raise NotImplementedError


class StageDelivery(Delivery):
    """CSV files in a stage folder, named as the listing names them."""

    def __init__(self, spark: SparkSession, stage_dir: str, listing: DataFrame):
        self.spark, self.stage_dir, self._listing = spark, stage_dir.rstrip("/"), listing

    def listing(self) -> DataFrame:
        return self._listing

    def lines(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], schemas.DELIVERED_LINE).withColumn(
                "misread", F.lit(None).cast("string"))
        return read_delivered_csv(self.spark, [f"{self.stage_dir}/{f}" for f in files])


class TableDelivery(Delivery):
    """Delivered lines already held as rows (for example a table of exported lines)."""

    def __init__(self, lines: DataFrame, listing: DataFrame):
        self._lines, self._listing = lines, listing

    def listing(self) -> DataFrame:
        return self._listing

    def lines(self, files: list[str]) -> DataFrame:
        return self._lines.where(F.col("file_name").isin(files))
