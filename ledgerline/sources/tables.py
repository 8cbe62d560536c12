"""Loading the three raw inputs from a folder of Parquet tables.

A folder holds ``shoppers.parquet``, ``order_records.parquet`` and
``refund_lines.parquet``.  Each is read with its declared schema, which binds
columns by name, so an added or reordered column never shifts values.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import ORDER_RECORDS, REFUND_LINES, SHOPPERS

log = logging.getLogger(__name__)

INPUT_NAMES = ("shoppers", "order_records", "refund_lines")
_SCHEMAS = {"shoppers": SHOPPERS, "order_records": ORDER_RECORDS, "refund_lines": REFUND_LINES}


class MissingInputError(RuntimeError):
    """An input table is missing or holds no rows; nothing has been written."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a folder with a declared schema."""
    schema = schema or _SCHEMAS[name]
    path = table_path(folder, name)
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolve the path now, so a missing input fails here
    except AnalysisException as e:
        raise MissingInputError(f"input {name!r} is missing at {path}: {e}") from e
    return df


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A full read of a table registered in the session catalog."""
    return spark.table(name)


def write_catalog_table(df: DataFrame, name: str, path: str) -> None:
    """Replace a table registered in the session catalog with ``df``, stored at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Stop with an error naming the input when it holds no rows."""
    if df.isEmpty():
        raise MissingInputError(f"input {name!r} is empty")
    return df


@dataclass(frozen=True)
class RetailInputs:
    """The three raw inputs of the daily consolidation."""

    shoppers: DataFrame
    order_records: DataFrame
    refund_lines: DataFrame

    def require(self, *names: str) -> "RetailInputs":
        """Check that the named inputs (all by default) hold rows."""
        for name in names or INPUT_NAMES:
            require_rows(getattr(self, name), name)
        return self


class FolderInputs(RetailInputs):
    """The inputs of a folder; each is opened when a job first uses it, so that a
    job runs without the inputs it doesn't read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.__dict__.update(_spark=spark, _folder=folder)

    @cached_property
    def shoppers(self) -> DataFrame:
        return read_table(self._spark, self._folder, "shoppers")

    @cached_property
    def order_records(self) -> DataFrame:
        return read_table(self._spark, self._folder, "order_records")

    @cached_property
    def refund_lines(self) -> DataFrame:
        return read_table(self._spark, self._folder, "refund_lines")


def load_inputs(spark: SparkSession, folder: str, require: tuple[str, ...] = ()) -> RetailInputs:
    """The three inputs of a folder; ``require`` names inputs that must hold rows."""
    inputs = FolderInputs(spark, folder)
    if require:
        inputs.require(*require)
    return inputs


def input_presence(spark: SparkSession, folder: str) -> DataFrame:
    """One row per input: its row count and whether it is present with rows.

    A missing path counts as zero rows here; use :func:`check_inputs` to stop a
    job before it writes anything.
    """
    rows = []
    for name in INPUT_NAMES:
        try:
            df = read_table(spark, folder, name).select(F.lit(name).alias("input"))
        except MissingInputError:
            rows.append(
                spark.range(1).select(F.lit(name).alias("input"), F.lit(0).cast("bigint").alias("rows"))
            )
            continue
        rows.append(
            df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("input"), "rows")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("present", F.col("rows") > 0)


def check_inputs(spark: SparkSession, folder: str) -> None:
    """Raise :class:`MissingInputError` naming the first missing or empty input."""
    for name in INPUT_NAMES:
        require_rows(read_table(spark, folder, name), name)
