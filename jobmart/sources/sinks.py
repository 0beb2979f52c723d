"""Writing and publishing warehouse layers.

Tables are Parquet directories under a warehouse root. The root defaults to a
fresh folder inside the cluster's shared ``spark.checkpoint.dir``; it is only
created locally when that setting is unset and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, which ``checkpoint()`` then uses too."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="jobmart-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's tables, inside the shared checkpoint folder."""
    return f"{shared_root(spark)}/jobmart/{purpose}-{uuid.uuid4().hex[:12]}"


def load_raw(df: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Replace the raw table at ``target`` with ``df``; return the table and the rows written.

    The count comes from the write itself (an observed metric), not from a
    second scan.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    written = int(obs.get["rows"])
    return df.sparkSession.read.parquet(target), written


def publish_table(df: DataFrame, root: str, layer: str, name: str,
                  cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Store a model as ``{root}/{layer}/{name}``, replacing an earlier version; read it back.

    ``cluster_by`` sorts each task's rows before writing (no shuffle), which
    keeps Parquet row-group min/max statistics narrow on those columns, so
    later scans filtering on them skip most row groups.
    """
    path = f"{root.rstrip('/')}/{layer}/{name}"
    (df.sortWithinPartitions(*cluster_by) if cluster_by else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_named_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Store a model as :func:`publish_table` does and register it in the catalog as ``{layer}_{name}``."""
    table = f"{layer}_{name}"
    df.write.mode("overwrite").format("parquet").saveAsTable(table, path=f"{root.rstrip('/')}/{layer}/{name}")
    return df.sparkSession.table(table)


def publish_view(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Make a model queryable by SQL as ``{layer}_{name}`` without storing it."""
    df.createOrReplaceTempView(f"{layer}_{name}")
    return df


def read_layer(spark: SparkSession, layer: str, name: str, root: str | None = None) -> DataFrame:
    """A published model: the stored table under ``root`` if given, else the temp view."""
    if root is not None:
        return spark.read.parquet(f"{root.rstrip('/')}/{layer}/{name}")
    return spark.table(f"{layer}_{name}")
