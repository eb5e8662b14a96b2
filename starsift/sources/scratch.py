"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def _run_folder(spark: SparkSession) -> str:
    """Get or create this application's subdirectory of the checkpoint directory. It is deleted on application exit."""
    checkpoint_dir = _shared_folder(spark)
    if checkpoint_dir not in _run_folders:
        _run_folders[checkpoint_dir] = (
            f"{checkpoint_dir.rstrip('/')}/starsift-{uuid4().hex}"
        )
        run_dir = Location(spark, _run_folders[checkpoint_dir])
        run_dir.make_folder()
        run_dir.remove_on_exit()
    return _run_folders[checkpoint_dir]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, valid until the enclosing `scratch_scope` or the application exits."""
    return f"{_scope_folder.get() or _run_folder(spark)}/{uuid4().hex}"


def app_scratch_path(spark: SparkSession, name: str) -> str:
    """Return the scratch path for `name`, valid until the application exits regardless of any `scratch_scope`."""
    return f"{_run_folder(spark)}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Streaming jobs need this after each micro-batch."""
    scope_dir = scratch_path(spark)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Location(spark, scope_dir).remove()


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives Spark accurate size statistics,
    so the result is broadcast only if it is actually small. The result is bound to `session`, which
    defaults to the input's session.
    """
    session = session or rows.sparkSession
    path = scratch_path(session)
    rows.write.parquet(path)
    return session.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build` and delete its intermediate scratch data."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
