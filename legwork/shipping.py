"""Make this package importable on executors, for jobs that run Python code on them."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from legwork.filesystem import FileSystem
from legwork.workspace import get_shared_dir

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source files to all current and future executors, once per application.

    Does nothing if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    shared_dir = get_shared_dir(spark)
    fs = FileSystem(spark, shared_dir)
    zip_path = f"{fs.make_temporary_folder(shared_dir, 'legwork-code').path}/{_PACKAGE_DIR.name}.zip"
    fs.write(zip_path, zip_buffer.getvalue())
    sc.addPyFile(fs.absolute(zip_path))
    _shipped_contexts.add(sc)
