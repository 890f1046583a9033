"""Session services: scratch tables on shared storage, concurrent jobs and scoped options."""

from __future__ import annotations

import functools
import itertools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_TASKS = 200_000
# A grouping's hash table takes some twenty times the bytes that its rows have in Parquet.
_GROUPED_BYTES_PER_TASK = 8 * 1024 * 1024
_GROUPED_ROWS_PER_FILE = 1_000_000
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Scope:
    """The name of a scratch folder, and the broadcasts that share its lifetime."""

    def __init__(self) -> None:
        self.name = f"basketlens-{uuid.uuid4().hex}"
        self.broadcasts: list[Broadcast] = []


_PROCESS_SCOPE = _Scope()
_scope: ContextVar[_Scope] = ContextVar("scope", default=_PROCESS_SCOPE)
_option_locks: dict[str, threading.RLock] = {}


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="basketlens-", ignore_cleanup_errors=True)


def is_local_mode(spark: SparkSession) -> bool:
    """Whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without that setting gets a temporary folder. A cluster must name one.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    with _get_option_lock(CHECKPOINT_SETTING):
        if context.getCheckpointDir() is None:
            if not configured and not is_local_mode(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            context.setCheckpointDir(configured or _get_local_temp_folder().name)
    return (configured or context.getCheckpointDir()).rstrip("/")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The Hadoop file system that holds ``path``, and the path as that file system takes it."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _file_sizes(df: DataFrame) -> Iterator[int]:
    paths = (hadoop_path(df.sparkSession, unquote(name)) for name in df.inputFiles())
    return (files.getFileStatus(path).getLen() for files, path in paths)


def input_size_exceeds(df: DataFrame, n_bytes: int) -> bool:
    """Whether the files behind a batch DataFrame hold more than ``n_bytes``."""
    return any(total > n_bytes for total in itertools.accumulate(_file_sizes(df)))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path on shared storage."""
    return f"{shared_folder(spark)}/{_scope.get().name}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Give a block a new scratch folder of its own, and remove that folder when the block ends.

    The block's broadcasts go too. Whatever has to outlive it must be published or collected inside it.
    """
    scope = _Scope()
    files, own_folder = hadoop_path(spark, f"{shared_folder(spark)}/{scope.name}")
    files.mkdirs(own_folder)
    outer = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(outer)
        files.delete(own_folder, True)
        for shared in scope.broadcasts:
            shared.destroy()


def scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of checked size until the end of the current ``scratch_scope``, if any."""
    shared = spark.sparkContext.broadcast(value)
    if (scope := _scope.get()) is not _PROCESS_SCOPE:
        scope.broadcasts.append(shared)
    return shared


def materialize(
    df: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Compute ``df`` once into a scratch table and return a scan of it, in ``spark`` if given.

    The table outlives lost executors, cuts the lineage, and has a measured size, so Spark
    broadcasts it only when it really is small.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, label)
    df.write.option(_SUCCESS_MARKER, False).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but row by row: for rows too wide to be read in columnar batches."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """A few rows of labels or measures as a DataFrame that is read without Python workers."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def compute_num_parts(size: int, part_size: int) -> int:
    """How many parts of at most ``part_size`` hold ``size`` things; at least one."""
    return max(1, -(-size // part_size))


def compute_num_tasks(spark: SparkSession, work: int, least: int, most: int) -> int:
    """Two or more tasks that fill the cluster in whole waves, each with ``least`` to ``most`` work."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        2,
        min(
            compute_num_parts(work, least),
            n_cores * compute_num_parts(work, n_cores * most),
            _MAX_TASKS,
        ),
    )


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs at the same time and return their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [job.result() for job in running]


def shared_property(compute: Callable[[Any], Any]) -> property:
    """A property that is computed once, however many concurrent jobs ask for it.

    Jobs that are waiting for it share a failure too; a later caller tries again.
    """
    slot = f"_shared_{compute.__name__}"

    @functools.wraps(compute)
    def get(owner: object) -> Any:
        own: Future = Future()
        shared = vars(owner).setdefault(slot, own)
        if shared is own:
            try:
                own.set_result(compute(owner))
            except BaseException as error:
                del vars(owner)[slot]
                own.set_exception(error)
        return shared.result()

    return property(get)


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write Parquet tables side by side in a new folder, all at the same time."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        functools.partial(df.write.parquet, f"{folder}/{name}")
        for name, df in tables.items()
    )
    run_in_parallel(spark, *writes)


def _get_option_lock(key: str) -> threading.RLock:
    return _option_locks.setdefault(key, threading.RLock())


@contextmanager
def session_option(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a SQL option for the duration of a block; threads that want the same option take turns."""
    with _get_option_lock(key):
        before = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before)


@contextmanager
def bounded_tasks(df: DataFrame) -> Iterator[None]:
    """Give the jobs that run in a block more tasks, rather than larger ones, as the files behind ``df`` grow.

    A grouping holds the keys of a whole file split before its shuffle, and those of a whole partition after it.
    Both are kept small here. Unlike a repartition, this still lets a hot key collapse before it is shuffled.
    """
    spark = df.sparkSession
    n_tasks = min(
        compute_num_parts(sum(_file_sizes(df)), _GROUPED_BYTES_PER_TASK), _MAX_TASKS
    )
    options = {
        "spark.sql.shuffle.partitions": max(
            n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * _GROUPED_BYTES_PER_TASK,
        "spark.sql.files.minPartitionNum": max(
            n_tasks, spark.sparkContext.defaultParallelism
        ),
        # A row group is never split between tasks, so the tables written in the block get short ones.
        "spark.sql.files.maxRecordsPerFile": _GROUPED_ROWS_PER_FILE,
    }
    with ExitStack() as scope:
        if n_tasks > 1:
            for key, value in options.items():
                scope.enter_context(session_option(spark, key, str(value)))
        yield
