"""Versions of a warehouse: whole sets of tables, published in one step.

A build or delivery writes its rows to new folders and changes no file that exists.
When all are written it publishes a manifest, a small JSON file that names the
folders of every table. Readers take the latest manifest, so they see the tables of
before or after, never a mixture, and what a stopped run left behind is never read.
Earlier manifests stay: the path of one can stand wherever a warehouse folder can.

    <warehouse>/_versions/00000002.json      the second version
    <warehouse>/purchase_orders/<unique>/    rows that one build or delivery stored
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from emporium.session import create_file, list_folder, read_file

VERSIONS_FOLDER = "_versions"
_SUFFIX = ".json"


class PublishedMeanwhile(RuntimeError):
    """Another build or delivery published a version after this one had started."""


@dataclass(frozen=True)
class Version:
    """One published state of a warehouse.

    ``tables`` maps a table to its folders, relative to the warehouse. ``deliveries``
    maps the name of each delivery since the last build to its row counts per table.
    """

    warehouse: str
    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    deliveries: dict[str, list[dict]] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return _manifest_path(self.warehouse, self.number)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(*[f"{self.warehouse}/{folder}" for folder in self.tables[name]])


def _manifest_path(warehouse: str, number: int) -> str:
    return f"{warehouse}/{VERSIONS_FOLDER}/{number:08d}{_SUFFIX}"


def _read(spark: SparkSession, path: str) -> Version:
    warehouse, _, name = path.rsplit("/", 2)
    stated = json.loads(read_file(spark, path))
    return Version(warehouse, int(name.removesuffix(_SUFFIX)), stated["tables"], stated["deliveries"])


def version_numbers(spark: SparkSession, warehouse: str) -> list[int]:
    """The published versions of a warehouse, oldest first."""
    names = list_folder(spark, f"{warehouse.rstrip('/')}/{VERSIONS_FOLDER}")
    return [int(n.removesuffix(_SUFFIX)) for n in names if n.endswith(_SUFFIX) and n[0].isdigit()]


def find_version(spark: SparkSession, folder: str) -> Version | None:
    """The latest version in a warehouse folder, or the very version whose manifest ``folder`` is; else None."""
    folder = folder.rstrip("/")
    if folder.endswith(_SUFFIX):
        return _read(spark, folder)
    numbers = version_numbers(spark, folder)
    return _read(spark, _manifest_path(folder, numbers[-1])) if numbers else None


def new_folder(name: str) -> str:
    """A folder for new rows of a table, relative to the warehouse, that nothing else writes to."""
    return f"{name}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, before: Version, tables: dict[str, list[str]], deliveries: dict[str, list[dict]]) -> Version:
    """Makes ``tables`` the version after ``before``, unless another run was faster (``PublishedMeanwhile``)."""
    new = Version(before.warehouse, before.number + 1, tables, deliveries)
    text = json.dumps({"tables": tables, "deliveries": deliveries}, indent=1)
    if not create_file(spark, new.path, text):
        raise PublishedMeanwhile(f"{new.path} exists already; run again on top of it")
    return new
