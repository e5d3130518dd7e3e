"""Where jobs put the files they write.

Jobs that land tables, reports or stream checkpoints write below the shared
folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so concurrent or repeated runs never touch each other's output.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterable, TypeVar

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    When the setting is absent on a local session (tests, notebooks) a private
    folder is created and registered as the checkpoint folder. On a cluster an
    absent setting is an error: a machine-local folder would not be visible to
    other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


T = TypeVar("T")


def run_concurrently(tasks: Iterable[Callable[[], T]], max_workers: int = 4) -> list[T]:
    """Run independent Spark actions from several driver threads at once.

    Each task submits its own jobs; small jobs then share the executors instead
    of waiting in line. Results come back in task order and the first error is
    raised.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
