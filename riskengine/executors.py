"""Make this package importable in the Python workers of a cluster."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from riskengine.sources.scratch import ManagedFolder, get_checkpoint_root

ARCHIVE_NAME = "riskengine.zip"

_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per application.

    This is a no-op if the package was loaded from an archive, e.g. via `--py-files`.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if package_dir.is_dir() and not any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            staging_dir = ManagedFolder(get_checkpoint_root(spark), "code")
            staging_dir.remove_at_exit()
            (staging_dir / ARCHIVE_NAME).write_bytes(_zip_package(package_dir))
            sc.addPyFile((staging_dir / ARCHIVE_NAME).absolute().uri)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
