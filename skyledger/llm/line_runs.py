"""Lines that many documents share, found and dropped with levelled sorted runs.

A run is a sorted Parquet table of line keys with the number of documents each was found
in. Every new batch of documents is joined against the runs, leaves out the keys they have
already settled, and adds one run of its own. When a level holds ``fan_in`` runs they are
merged into one run of the next level, so the number of runs grows with the logarithm of
the number of batches.

A line's key is the line without white space at its ends and with A-Z in lower case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.llm.text import SPACE, ascii_lower, read_table, row_id
from skyledger.sources.scratch import scratch_root

KEY = ["h1", "h2"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def _hashed(key: Column) -> list[Column]:
    """128 bits of a key as two columns."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


class LineRuns:
    """Line keys of all batches added so far, with their document counts.

    ``min_docs``: documents that must share a line for it to be dropped.
    ``min_chars``: shortest key that counts; a line of white space only has an empty key
    and always stays unless this is 0.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 10, min_chars: int = 1,
                 fan_in: int = 3):
        self.spark, self.min_docs, self.min_chars, self.fan_in = spark, min_docs, min_chars, fan_in
        self.root = f"{scratch_root(spark)}/line-runs"
        self.levels: list[list[str]] = []
        self._made = 0

    def _store(self, counts: DataFrame, level: int) -> None:
        path = f"{self.root}/level-{level}/run-{self._made}"
        self._made += 1
        counts.repartitionByRange("h1").sortWithinPartitions(*KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        schema = "h1 long, h2 long, n_docs long"
        runs = [self.spark.read.schema(schema).parquet(p) for p in paths]
        return reduce(DataFrame.union, runs, self.spark.createDataFrame([], schema))

    def counts(self) -> DataFrame:
        """``h1, h2, n_docs`` over every run. A key stops counting once a run settles it."""
        return (self._read([p for level in self.levels for p in level])
                .groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs")))

    def common(self) -> DataFrame:
        """The keys found in ``min_docs`` documents or more."""
        return self.counts().where(F.col("n_docs") >= self.min_docs).select(*KEY)

    def add(self, docs: DataFrame) -> None:
        """Count the lines of ``docs`` (column ``text``) and store them as one run."""
        keys = F.array_distinct(F.transform(_lines(F.col("text")), _key))
        found = (docs.select(F.explode(keys).alias("key"))
                 .where(F.length("key") >= self.min_chars)
                 .select(*_hashed(F.col("key")))
                 .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs")))
        paths = [p for level in self.levels for p in level]
        if paths:
            settled = self._read(paths).where(F.col("n_docs") >= self.min_docs)
            found = found.join(settled, KEY, "left_anti")
        self._store(found, 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._store(self._read(full).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs")),
                        level + 1)
            level += 1

    def drop_common(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the common lines taken out of ``text``, and two more columns in a
        struct ``lines``: ``total`` before dropping and ``dropped``. An input column of that
        name gives way.

        NULL and empty texts are one empty line and come back as an empty text. Each
        document's dropped positions come from a join on line hashes; its text moves once,
        to meet them. Rows that agree in every column also agree in what they lose.
        """
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                           F.col("text"), row_id(docs).alias("k1"),
                           F.xxhash64(F.lit(1), "text").alias("k2"))
        at = rows.select("k1", "k2", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        at = (at.select("k1", "k2", "pos", _key(F.col("line")).alias("key"))
              .where(F.length("key") >= self.min_chars)
              .select("k1", "k2", "pos", *_hashed(F.col("key"))))
        gone = (at.join(self.common(), KEY, "left_semi").groupBy("k1", "k2")
                .agg(F.sort_array(F.collect_set("pos")).alias("gone")))
        joined = (rows.join(gone, ["k1", "k2"], "left")
                  .select("doc", _lines(F.col("text")).alias("line"),
                          F.coalesce("gone", F.array().cast("array<int>")).alias("gone")))
        # The kept lines are the stretches between dropped positions.
        before = F.concat(F.array(F.lit(-1)), "gone")
        after = F.concat("gone", F.array(F.size("line")))
        kept = F.flatten(F.transform(
            F.arrays_zip(before.alias("a"), after.alias("b")),
            lambda gap: F.slice("line", gap["a"] + 2, gap["b"] - gap["a"] - 1)))
        text = F.when(F.size("gone") == 0, F.coalesce("doc.text", F.lit(""))).otherwise(
            F.array_join(kept, "\n"))
        return joined.select(
            *[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns
              if c != "lines"],
            F.struct(F.size("line").cast("long").alias("total"),
                     F.size("gone").cast("long").alias("dropped")).alias("lines"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      batches: int = 4) -> DataFrame:
    """Load ``docs`` into new runs in ``batches`` parts, then drop the common lines from all
    of them; see :meth:`LineRuns.drop_common`."""
    runs = LineRuns(docs.sparkSession, min_docs, min_chars)
    part = F.pmod(row_id(docs), F.lit(batches))
    for batch in range(batches):
        runs.add(docs.where(part == batch))
    return runs.drop_common(docs)


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because ten documents or more share them, and
    the SHA-256 of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))
