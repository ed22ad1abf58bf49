"""Shared working folders for steps whose results are read more than once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from torque.sources.lake import work_root

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run, in the folder that all executors share."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: losing an executor later costs no recomputation. The
    shuffle files of the write are of no more use then, so Spark removes them.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    if (made := _made.get()) is not None:
        made.append(path)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def result_only(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``step`` with its result stored, and then all that ``stored`` wrote on the way removed.

    So the disk holds the working tables of one step at a time, not of all steps
    of a session. Nothing but the result may read them later.
    """

    @wraps(step)
    def run(*args, **kwargs) -> DataFrame:
        made: list[str] = []
        outer = _made.set(made)
        try:
            result = step(*args, **kwargs)
            _made.reset(outer)
            outer = None
            return stored(result, step.__name__.strip("_").replace("_", "-"))
        finally:
            if outer is not None:
                _made.reset(outer)
            context = SparkSession.active().sparkContext
            for folder in made:
                path = context._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    return run
