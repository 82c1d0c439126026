"""Session helpers: where jobs keep checkpoints and intermediate tables.

Jobs cut long lineages (the rounds of keep-first deduplication, iterative fits) with
``DataFrame.checkpoint()`` and write their state tables under the folder that the cluster
names in ``spark.checkpoint.dir``. That folder must be shared storage on a cluster. Only
when a session has no checkpoint folder at all (a local test session) do we create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Tables stored since the innermost running ``stored_alone`` began.
_steps: ContextVar[list[DataFrame] | None] = ContextVar("steps", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="chaffsieve-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a folder not used before, under the session's checkpoint folder."""
    root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/chaffsieve-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that runs inside as soon as it has ended."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors; unlike one, its
    size is known to the planner, which then broadcasts it only when it is small. The
    shuffle files behind it are freed at once, so a job of many steps needs the disk of its
    largest step only.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    with freed_shuffles(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._chaffsieve_folder = os.path.dirname(path)
    if (steps := _steps.get()) is not None:
        steps.append(table)
    return table


def stored_alone(make: Callable[[], DataFrame], name: str = "table") -> DataFrame:
    """Store what ``make`` returns, and delete the tables that were stored on the way to it."""
    steps: list[DataFrame] = []
    before = _steps.set(steps)
    try:
        result = make()
    finally:
        _steps.reset(before)
    table = stored(result, name)
    release(*steps)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned and that no later step reads."""
    for table in tables:
        fs, folder = _fs(table.sparkSession, table._chaffsieve_folder)
        fs.delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder so later plans start from it.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per task slot before CPU-heavy work.

    A table stored as a few large files (or one file with one row group) is read as very
    few partitions, which would leave most cores idle in the segmentation and hashing
    stages. Large inputs already have many more splits than slots and pass unchanged, so
    this adds a shuffle only where the input is small.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def with_column_once(df: DataFrame, name: str, expr) -> DataFrame:
    """Add ``name = expr`` so that ``expr`` is evaluated once per row, whatever follows.

    Filters on a projected column are pushed below the projection with the expression
    copied into them, which would run an expensive expression (a JSON parse, a Python
    UDF) once per use. Producing the value through a one-element ``explode`` keeps
    it a plain column for everything above.
    """
    others = [c for c in df.columns if c != name]
    return df.select(*others, F.explode(F.array(expr)).alias(name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def numbered_children(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, int, str]]:
    """Children named ``<prefix>-<n>`` or ``<prefix>-<n>-<attempt>``: (n, attempt, path).

    Outputs are written to numbered folders and never overwritten, so nothing a caller
    points at is deleted; an unfinished attempt is left in place and a new attempt
    folder is used instead.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(prefix + "-"):
            continue
        parts = name[len(prefix) + 1:].split("-")
        if all(x.isdigit() for x in parts) and 1 <= len(parts) <= 2:
            attempt = int(parts[1]) if len(parts) == 2 else 0
            found.append((int(parts[0]), attempt, f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def attempt_path(spark: SparkSession, root: str, prefix: str, number: int) -> str:
    """A path not used before for output ``number`` under ``root``."""
    used = [a for n, a, _ in numbered_children(spark, root, prefix) if n == number]
    base = f"{root.rstrip('/')}/{prefix}-{number:06d}"
    return base if not used else f"{base}-{max(used) + 1}"


def committed_output(spark: SparkSession, root: str, prefix: str, number: int) -> str | None:
    """The committed attempt of output ``number``, if any."""
    for n, _, path in numbered_children(spark, root, prefix):
        if n == number and committed(spark, path):
            return path
    return None


def latest_committed(spark: SparkSession, root: str, prefix: str,
                     below: int | None = None) -> tuple[int, str] | None:
    """(number, path) of the highest-numbered committed output, optionally below a number."""
    best = None
    for n, _, path in numbered_children(spark, root, prefix):
        if below is not None and n >= below:
            continue
        if committed(spark, path) and (best is None or n > best[0]):
            best = (n, path)
    return best


def next_number(spark: SparkSession, root: str, prefix: str) -> int:
    """One above every output number used so far, finished or not."""
    return max((n for n, _, _ in numbered_children(spark, root, prefix)), default=0) + 1


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def content_mark(table: DataFrame) -> str:
    """A mark of the files that ``table`` reads now; it changes when files are added or rewritten.

    ``table`` has to be a plain read of files.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    total = table.select(file.alias("file")).distinct().agg(F.sum(F.col("file").cast("decimal(38,0)")).alias("s"))
    return str(total.first().s)


_SHIPPED_FLAG = "spark.chaffsieve.shippedPackage"


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable on executors for its pandas UDFs.

    Python workers unpickle UDFs by module name, so the package must be on their path.
    Clusters usually ship it with ``--py-files``; if the workers were not started with
    it, the package is zipped once per application and added with ``addPyFile``.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_FLAG, "") or getattr(sc, "_chaffsieve_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="chaffsieve-pyfiles-")
    archive = os.path.join(target, "chaffsieve.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    sc._chaffsieve_shipped = True
