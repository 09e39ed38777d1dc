"""Folders whose content is switched from one version to the next at once.

Data files of a new version go to a folder of their own, where no reader looks.
Then a small manifest, a JSON file with the next version number as its name,
is moved into ``<root>/versions``.  Readers follow the manifest with the highest
number.  So they see the old version or the new one, whatever fails in between,
and of two jobs that publish at the same time one gets an error.

Nothing of an earlier version is changed or removed; readers that started
before the switch finish undisturbed.  :func:`unused_folders` lists what no
recent version refers to, for whoever cleans up.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionConflict(RuntimeError):
    """Another job published the same version first."""


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    location = hadoop.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    location, files = _file_system(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(location)] if files.exists(location) else []


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """The versions published under ``root``, oldest first."""
    stems = (name.removesuffix(".json") for name in _names(spark, f"{root}/versions") if name.endswith(".json"))
    return sorted(int(stem) for stem in stems if stem.isdigit())


def read_version(spark: SparkSession, root: str, number: int | None = None) -> tuple[int, dict]:
    """A version's number and manifest: the newest unless ``number`` is given; 0 and nothing if there is none."""
    numbers = [number] if number is not None else version_numbers(spark, root)
    if not numbers:
        return 0, {}
    text = spark.read.text(f"{root}/versions/{numbers[-1]:010d}.json", wholetext=True).first()[0]
    return numbers[-1], json.loads(text)


def publish_version(spark: SparkSession, root: str, number: int, manifest: dict) -> None:
    """Make ``manifest`` version ``number`` of ``root``; :class:`VersionConflict` if there is one already."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    draft, files = _file_system(spark, f"{root}/versions/.{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(manifest).encode()))
    stream.close()
    context = hadoop.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(draft, hadoop.Path(f"{root}/versions/{number:010d}.json"), no_options)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if number in version_numbers(spark, root):
            raise VersionConflict(f"version {number} of {root} was published meanwhile; run the job again") from error
        raise


def data_folder() -> str:
    """A new folder name, relative to the root, for a version's data."""
    return f"data/{uuid.uuid4().hex}"


def unused_folders(spark: SparkSession, root: str, keep: int = 1) -> list[str]:
    """Data folders under ``root`` that none of the ``keep`` newest versions refers to.

    They belong to older versions or to jobs that failed or still run.
    """
    manifests = [read_version(spark, root, number)[1] for number in version_numbers(spark, root)[-keep:]]
    used = {folder for manifest in manifests for folder in (*manifest["folders"].values(), *manifest.get("waiting", {}))}
    return sorted(f"{root}/data/{name}" for name in _names(spark, f"{root}/data") if f"data/{name}" not in used)


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Replace all tables under ``root`` together."""
    number, _ = read_version(spark, root)
    folder = data_folder()
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    manifest = {
        "folders": dict.fromkeys(tables, folder),
        "schemas": {name: table.schema.jsonValue() for name, table in tables.items()},
    }
    publish_version(spark, root, number + 1, manifest)


def read_published(spark: SparkSession, root: str, name: str, number: int | None = None) -> DataFrame:
    """One of the tables under ``root``, as of the newest version or of ``number``."""
    _, manifest = read_version(spark, root, number)
    if name not in manifest.get("folders", {}):
        raise FileNotFoundError(f"no table {name} under {root}")
    schema = StructType.fromJson(manifest["schemas"][name])
    return spark.read.schema(schema).parquet(f"{root}/{manifest['folders'][name]}/{name}")
