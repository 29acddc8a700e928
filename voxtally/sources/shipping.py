"""Distribute this package to Python workers so that it does not need to be installed on executors."""

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from voxtally.sources.files import write_bytes
from voxtally.sources.scratch import get_checkpoint_dir

_PACKAGE = "voxtally"
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors once per application, like ``--py-files``.

    The archive is stored outside any scratch scope, because replacement executors need to fetch it again.
    """
    context = spark.sparkContext
    with _lock:
        if context in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(
                resources.files(_PACKAGE), _PACKAGE
            ):
                archive.writestr(name, source)
        path = f"{get_checkpoint_dir(spark)}/{_PACKAGE}/{_PACKAGE}-{context.applicationId}.zip"
        write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_contexts.add(context)
