"""Intermediate tables in the cluster's shared checkpoint folder.

Writing an intermediate result as Parquet cuts its lineage: a lost executor
costs the tasks it was running, not the steps before.  A reread table also
reaches a join through an exchange of its own, which lets adaptive execution
split a hot key on either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import fs

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEAN_UP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter"
#: With these, Spark leaves out rows before it shuffles them for an inner join if a Bloom filter
#: of the other side's keys, of 8 MB at most, rules them out.  The other side needs a condition.
FILTER_BEFORE_JOIN = {
    f"{_BLOOM_FILTER}.enabled": "true",
    f"{_BLOOM_FILTER}.applicationSideScanSizeThreshold": "0",
    f"{_BLOOM_FILTER}.creationSideThreshold": "10g",
}


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; the warehouse where it is unset."""
    return spark.conf.get(CHECKPOINT_CONF, None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set these for a while, then what was set before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Scratch:
    """The intermediate tables of one run, in a new folder of their own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = fs.new_scratch(spark, shared_folder(spark), job)

    def store(self, df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` under the Spark ``settings`` and return the written table.  Nothing
        reads the shuffles behind it again, so Spark may remove their files at once."""
        path = f"{self.root}/{name}"
        with spark_settings(self.spark, {CLEAN_UP_CONF: "true"} | (settings or {})):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run stored and no longer reads."""
        for name in names:
            fs.remove_scratch(self.spark, f"{self.root}/{name}")
