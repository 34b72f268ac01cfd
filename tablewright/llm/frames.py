"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root

#: A word is a run of characters other than space, tab and the line breaks \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep it in the shared checkpoint folder and return
    it with a short lineage.  Lost executors only re-read the files."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def own_columns(df: DataFrame) -> list[Column]:
    """The columns of ``df`` by name, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def text_key(text: Column) -> Column:
    """A hash of the text that tells rows of one id with different texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def numbered(df: DataFrame, group: str, order: list[str], name: str, parts: int = 4096) -> DataFrame:
    """Number the rows of each ``group`` gaplessly from 0 in column ``name``.

    Rows are spread over ``parts`` hash buckets of the ``order`` columns; each
    bucket is numbered on its own and shifted by the sizes of the buckets
    before it, so no task holds a whole group.
    """
    from pyspark.sql import Window

    bucket, before = fresh(df, "_bucket", "_before")
    cut = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = cut.groupBy(group, bucket).agg(F.count(F.lit(1)).alias(before))
    shift = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn(before, F.coalesce(F.sum(before).over(shift), F.lit(0)))
    inside = Window.partitionBy(group, bucket).orderBy(*order)
    ranked = cut.withColumn(name, F.row_number().over(inside).cast("long") - 1)
    return (
        ranked.join(sizes, [group, bucket])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(bucket, before)
    )
