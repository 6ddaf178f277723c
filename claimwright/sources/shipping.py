"""Distribute the library to executors so that their Python workers can import it."""

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from claimwright.sources.scratch import create_application_dir

_contexts_with_library: WeakSet = WeakSet()
_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Distribute the library's source to current and future executors via shared storage, once per application."""
    package = Path(__file__).parents[1]
    with _lock:
        # If the library runs from an archive, it was submitted with --py-files and is already on the executors.
        if spark.sparkContext in _contexts_with_library or not package.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        library_dir = create_application_dir(spark, "library")
        zip_path = library_dir / f"{library_dir.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _contexts_with_library.add(spark.sparkContext)
