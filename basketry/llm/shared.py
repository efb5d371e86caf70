"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import scratch_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``, which may be in any store Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Like ``checkpoint()``, but the plan runs once and later steps read only the
    columns they need.  What is read back no longer depends on how tasks or
    rows were dealt out, so a lost executor cannot change it.
    ``options`` go to the Parquet writer.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """Stores what each round of a job hands to the next, and removes what the round before left here.

    Only folders that this object made are removed, and only once the next is complete.
    """

    def __init__(self, name: str, **options: str):
        self.name, self.options, self._path = name, options, None

    def store(self, df: DataFrame) -> DataFrame:
        last, self._path = self._path, scratch_dir(df.sparkSession, self.name)
        df.write.options(**self.options).parquet(self._path)
        if last:
            place = df.sparkSession._jvm.org.apache.hadoop.fs.Path(last)
            place.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
        return df.sparkSession.read.schema(df.schema).parquet(self._path)


def with_row_key(docs: DataFrame, name: str = "row_key") -> DataFrame:
    """Number the rows so that repeated and null ids still tell rows apart.

    The key is the row's place in the stored files, hence the same whenever a
    task runs again.  A table that does not come straight from Parquet files is
    stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", place.alias(name))
    except AnalysisException:  # the rows have no files
        return stored(docs, "rows").select("*", place.alias(name))


def any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator on documents take tables whose further columns have names that it uses itself."""
    @wraps(operator)
    def run(docs: DataFrame, *args, **more) -> DataFrame:
        further = {c: f"_column{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
        out = operator(docs.withColumnsRenamed(further), *args, **more)
        return out.withColumnsRenamed({new: c for c, new in further.items()})

    return run


def running_totals(df: DataFrame, order: Sequence[str], totals: dict[str, str]) -> DataFrame:
    """Add the totals over all rows that come earlier in ``order``.

    ``totals`` maps each new column to the numeric column it sums.  Rows are
    dealt out by ranges of ``order``, so equal leading keys are split over tasks
    as long as later keys differ, and only one row per task meets in one place.
    ``df`` is read twice (once to find the ranges): pass a stored table.
    """
    dealt = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()),
                   "ranges")
    each = dealt.groupBy("_part").agg(*[F.sum(c).alias(f"_{n}") for n, c in totals.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    base = each.select("_part", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}")
                                  for n in totals])
    inside = (Window.partitionBy("_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    within = dealt.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(n)
                                 for n, c in totals.items()])
    return (within.join(F.broadcast(base), "_part")
            .withColumns({n: F.col(n) + F.col(f"_{n}") for n in totals})
            .drop("_part", *[f"_{n}" for n in totals]))
