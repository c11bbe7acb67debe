"""Shared storage for checkpoints and intermediate tables.

Data that a job needs later is never stored only on an executor, so executor loss costs time but no data.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from delaylab.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="delaylab-"))
    return configured_dir or context.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder. Intended for aggregates."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_run_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder for a single job run."""
    return Folder(spark, get_shared_folder(spark)).new_subfolder(purpose)


def scratch_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates a temporary folder and deletes it on exit."""
    return Folder(spark, get_shared_folder(spark)).scratch_subfolder(purpose)


def materialize_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dictionaries: bool = True,
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    ``dictionaries=False`` disables dictionary encoding, making numeric tables larger but faster to write and read.
    """
    options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_table(
    df: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    dictionaries: bool = True,
) -> Iterator[DataFrame]:
    """Materialize ``df`` as a temporary Parquet table. Unlike a checkpoint, it supports column pruning."""
    with scratch_folder(df.sparkSession, purpose) as folder:
        yield materialize_parquet(df, f"{folder}/table", partition_by, dictionaries)
