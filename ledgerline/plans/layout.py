"""Where jobs write: one output area per input folder.

The area is taken from the session: ``spark.ledgerline.outputDir`` when set,
else the session's warehouse folder (``spark.sql.warehouse.dir``), which on a
cluster is shared storage.  Inside it, each input folder gets its own area named
after the folder and its full path, holding the stored tables and published files of its runs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ledgerline.outputDir"


@dataclass(frozen=True)
class OutputArea:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def files(self, name: str) -> str:
        return f"{self.root}/files/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"


def output_area(spark: SparkSession, tables_dir: str, job: str | None = None) -> OutputArea:
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    name = tables_dir.rstrip("/").rsplit("/", 1)[-1] or "inputs"
    # folders of one name in different places keep apart
    place = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    root = f"{base.rstrip('/')}/ledgerline/{name}-{place}"
    if job:
        root = f"{root}/{job}"
    return OutputArea(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return d.rstrip("/")
