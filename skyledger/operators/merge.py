"""Upserts: match a batch against a keyed table and emit the row changes it causes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

INSERTED, CHANGED, UNCHANGED = "inserted", "changed", "unchanged"


def _key_match(src: DataFrame, tgt: DataFrame, keys: list[str], null_safe: bool) -> Column:
    parts = [src[k].eqNullSafe(tgt[f"_old_{k}"]) if null_safe else src[k] == tgt[f"_old_{k}"]
             for k in keys]
    return reduce(lambda a, b: a & b, parts)


def classify(target: DataFrame, source: DataFrame, keys: list[str], compare_cols: list[str],
             carry_cols: list[str] = (), null_safe: bool = False) -> DataFrame:
    """Source rows tagged ``_outcome`` = inserted / changed / unchanged against ``target``.

    The target's matched values come along as ``_old_<col>`` for ``compare_cols`` and
    ``carry_cols`` (for example a surrogate key that an update must keep). Values compare
    NULL-safe; keys compare with ``=`` unless ``null_safe``, so a NULL key never matches.
    Target rows without a source row are not returned: an upsert leaves them alone.
    """
    old_cols = list(dict.fromkeys(list(keys) + list(compare_cols) + list(carry_cols)))
    tgt = target.select(*[F.col(c).alias(f"_old_{c}") for c in old_cols],
                        F.lit(True).alias("_matched"))
    joined = source.join(tgt, _key_match(source, tgt, keys, null_safe), "left")
    differs = reduce(lambda a, b: a | b,
                     [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in compare_cols],
                     F.lit(False))
    outcome = (F.when(F.col("_matched").isNull(), F.lit(INSERTED))
               .when(differs, F.lit(CHANGED)).otherwise(F.lit(UNCHANGED)))
    return joined.withColumn("_outcome", outcome).drop("_matched")


def upsert_changes(classified: DataFrame, cols: list[str]) -> DataFrame:
    """Change rows an upsert writes: an insert for a new key; for a changed row the old
    image as DELETE and the new one as INSERT, both flagged as halves of an update.
    Unchanged matches write nothing. ``cols`` are the table's columns in order; an old
    image takes ``_old_<col>`` where present."""
    changed = F.col("_outcome") == CHANGED
    new = F.struct(*cols, F.lit("INSERT").alias("change_action"), changed.alias("change_is_update"))
    old = F.struct(*[F.col(f"_old_{c}").alias(c) for c in cols],
                   F.lit("DELETE").alias("change_action"), F.lit(True).alias("change_is_update"))
    return (classified.where(F.col("_outcome") != UNCHANGED)
            .select(F.inline(F.when(changed, F.array(new, old)).otherwise(F.array(new)))))


def delete_changes(current: DataFrame, predicate: Column, cols: list[str]) -> DataFrame:
    """DELETE change rows for the rows where ``predicate`` is true; NULL keeps the row."""
    return (current.where(F.coalesce(predicate, F.lit(False)))
            .select(*cols, F.lit("DELETE").alias("change_action"),
                    F.lit(False).alias("change_is_update")))
