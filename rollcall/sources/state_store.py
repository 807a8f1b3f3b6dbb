"""Saving and reloading the tracker's state tables.

Each write goes to its own folder (``<root>/<table>``) and never replaces
anything already there: jobs write below a fresh run folder. Readers apply the
declared schema. Writing a table and reading it back is also how multi-stage
jobs cut their lineage on a cluster.

Per-batch outputs of streams (``<root>/batch_id=N``) are written once: a
replayed micro-batch finds its committed output and leaves it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources import schemas


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new table; fails if the table folder already exists."""
    path = table_dir(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``df`` as the current contents of a table and return them read back.

    Each call writes a new ``version=N`` folder; ``read_current`` reads the last
    complete one. Earlier versions stay until their owner removes them.
    """
    spark = df.sparkSession
    version = max(_numbers(spark, table_dir(root, name), "version"), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{table_dir(root, name)}/version={version}")
    return read_current(spark, root, name)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The contents that ``replace_table`` stored last."""
    path = table_dir(root, name)
    return spark.read.parquet(f"{path}/version={complete(spark, path, 'version')[-1]}")


def complete(spark: SparkSession, path: str, key: str) -> list[int]:
    """The N of all ``key=N`` folders in ``path`` whose write completed, in order."""
    return [n for n in sorted(_numbers(spark, path, key)) if is_committed(spark, f"{path}/{key}={n}")]


def last_batch(spark: SparkSession, path: str) -> int:
    """The last micro-batch whose output ``write_batch`` stored under ``path`` (-1: none)."""
    for batch_id in sorted(_numbers(spark, path, "batch_id"), reverse=True):
        if is_committed(spark, f"{path}/batch_id={batch_id}"):
            return batch_id
    return -1


def _numbers(spark: SparkSession, path: str, key: str) -> list[int]:
    """The N of all ``key=N`` folders in ``path``."""
    fs, p = _fs_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return [int(n.removeprefix(f"{key}=")) for n in names if n.startswith(f"{key}=")]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its success marker exists)."""
    fs, p = _fs_path(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def write_once(df: DataFrame, root: str, name: str) -> str:
    """Write table ``name`` unless a committed copy is already there (a restarted job)."""
    path = table_dir(root, name)
    if is_committed(df.sparkSession, path):
        return path
    df.write.mode("overwrite").parquet(path)
    return path


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one micro-batch's output under ``root/batch_id=N`` exactly once.

    A replay of a committed batch is skipped; returns whether rows were written.
    An earlier attempt of the same batch that never committed is replaced; that
    folder only ever holds this writer's own uncommitted output.
    """
    path = f"{root.rstrip('/')}/batch_id={int(batch_id)}"
    if is_committed(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_state(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = schemas.BY_NAME.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_dir(root, name))


def save_and_reload(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``root`` and return the stored table."""
    write_table(df, root, name)
    return df.sparkSession.read.parquet(table_dir(root, name))
