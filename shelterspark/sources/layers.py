"""Reading and writing the stored layers.

Layers are Parquet folders.  Bronze is append-only and committed per batch
of deliveries (see :mod:`shelterspark.plans.ingest`); silver and the marts are
replaced as a whole.  CSV is used only to export a mart for outside tools.

Replacing a layer writes its next version, ``<layer>/batch=<n>``, and readers take
the newest one that was written to the end.  A job that stops halfway therefore
leaves the layer as it was, readers of the version before are not disturbed, and
nothing that lies in a folder is ever deleted from here.

Scratch and layer folders live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) unless a caller passes its own root.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the session must name one: a machine-local temporary folder
    would not be visible to the other executors.  A session running in local
    mode without one gets a fresh folder of its own, which is then also set
    as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or pass an explicit root)"
            )
        root = tempfile.mkdtemp(prefix="shelterspark-")
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/shelterspark/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest finished version of the layer at ``path``."""
    versions = finished_batches(spark, path)
    if not versions:
        raise FileNotFoundError(f"no finished version of a layer in {path}")
    return f"{path}/batch={versions[-1]}"


def replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the versions before the newest one, for whoever tends the storage to remove."""
    return [f"{path}/batch={n}" for n in finished_batches(spark, path)[:-1]]


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest version of a stored Parquet layer, with the columns of ``schema`` if given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(newest_version(spark, path))


def overwrite_layer(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), **figures: Column) -> dict:
    """Make ``df`` the newest version of the layer at ``path``; its ``n_rows`` and other ``figures`` are taken while it is written."""
    taken = Observation()
    observed = df.observe(taken, F.count(F.lit(1)).alias("n_rows"), *(column.alias(name) for name, column in figures.items()))
    observed.write.partitionBy(*partition_by).parquet(f"{path}/batch={next_batch(df.sparkSession, path)}")
    return taken.get


def _batches(spark: SparkSession, path: str, inside: str = "") -> list[int]:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*{inside}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [f.getPath().getParent() if inside else f.getPath() for f in found or []]
    return sorted(int(f.getName().removeprefix("batch=")) for f in folders)


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches in ``path`` that were written to the end, in order.

    Spark leaves a ``_SUCCESS`` file in a folder once all its files are there.
    """
    return _batches(spark, path, "/_SUCCESS")


def next_batch(spark: SparkSession, path: str) -> int:
    """A number above those of all batches in ``path``, finished or not."""
    return max(_batches(spark, path), default=-1) + 1


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def move_batch(spark: SparkSession, source: str, target: str, n: int) -> None:
    """Move batch ``n`` from the folder ``source`` to ``target`` on the same file system, if ``source`` has it."""
    jvm = spark.sparkContext._jvm
    old, new = (jvm.org.apache.hadoop.fs.Path(f"{path}/batch={n}") for path in (source, target))
    files = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(old):
        files.mkdirs(new.getParent())
        if files.exists(new) or not files.rename(old, new):
            raise OSError(f"could not move {old} to {new}")


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest CSV export in ``path``, with one header line a file, and return its folder.

    NULL is an empty field, an empty string is a quoted empty field, dates
    are ``yyyy-MM-dd`` and doubles are written with enough digits to read
    back exactly.
    """
    export = f"{path}/batch={next_batch(df.sparkSession, path)}"
    (
        df.write.option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .csv(export)
    )
    return export


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the folder of one CSV export back with the exported table's column types."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )
