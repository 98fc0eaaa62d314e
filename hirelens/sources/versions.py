"""Tables that several runs may update at once without losing each other's rows.

Every update writes a new numbered version from the one before.  A version's number can be taken
once only: of two runs that start from the same version the slower one finds its
number taken, drops what it wrote and starts over from the newer version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hirelens.sources import release

Tables = dict[str, DataFrame]


def _folder(spark: SparkSession, base: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/versions")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """Number and folder of the newest version; 0 and None before the first."""
    path, files = _folder(spark, base)
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    taken = max((n for n in names if not n.startswith((".", "_"))), default=None)
    if taken is None:
        return 0, None
    return int(taken), f"{base.rstrip('/')}/runs/{release.read_line(spark, f'{path.toString()}/{taken}')}"


def _take(spark: SparkSession, base: str, number: int, run_id: str) -> bool:
    """Give the number to the run, unless another run has it."""
    jvm = spark.sparkContext._jvm
    path, files = _folder(spark, base)
    files.mkdirs(path)
    own = jvm.org.apache.hadoop.fs.Path(path, f".{uuid.uuid4().hex}")
    out = files.create(own, False)
    out.write(bytearray(run_id.encode("utf-8")))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        # Without the option to overwrite, a rename to a name in use fails.
        context.rename(own, jvm.org.apache.hadoop.fs.Path(path, f"{number:010d}"), options)
        return True
    except Py4JJavaError as error:
        files.delete(own, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise


def update(spark: SparkSession, base: str, build: Callable[[Tables | None], Tables], names: list[str], tries: int = 20) -> Tables:
    """Write the tables that ``build`` makes of the newest version's (None at first) as the next version, and return them."""
    for _ in range(tries):
        number, folder = latest(spark, base)
        tables = build(None if folder is None else release.read_run(spark, folder, names))
        run_id, run_path = release.new_run_path(base)
        release.write_run(tables, run_path)
        if _take(spark, base, number + 1, run_id):
            return release.read_run(spark, run_path, names)
        release.remove_own_run(spark, run_path)
    raise RuntimeError(f"other runs took every version of {base} in {tries} tries")
