"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import PARQUET_CODEC, Folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="martwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root, for output that has no explicit target."""
    return f"{get_scratch_root(spark)}/martwright-{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using the ``reader`` session if given.

    The result survives executor loss, has no lineage, and has accurate size statistics, so later joins
    broadcast it only if it really is small. Its files are deleted when the enclosing :func:`scratch_scope` exits,
    or otherwise on application exit. ``compact`` trades CPU for smaller files, which pays off for ID-heavy data.
    """
    spark = reader or rows.sparkSession
    scope = _scope.get()
    root = Folder(spark, get_scratch_root(spark))
    temp_dir = (
        scope.enter_context(root.borrow("martwright"))
        if scope
        else root.create_temporary("martwright")
    )
    rows.write.parquet(
        f"{temp_dir}/rows", compression=PARQUET_CODEC if compact else None
    )
    return spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in a block or function when it exits. Returned values must not depend on that data."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield
