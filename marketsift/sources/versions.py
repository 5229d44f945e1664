"""Versioned tables that can be overwritten atomically while being read.

Each version is written to its own directory under ``_versions`` and is never moved. It is published by
creating an empty marker file under ``_published``, whose name encodes the version number, directory and label.
Creating the marker is atomic on any file system, including object stores, so readers never see a partial
refresh and in-flight reads keep using the files they started with.

Nothing is deleted, so a bad refresh can be rolled back by republishing an earlier directory. Any directory
except the current one may be expired once its readers have finished.
"""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from marketsift.sources.files import create_file, is_file, list_names


class Version(NamedTuple):
    """A published table version. Numbers start at 1, and ``label`` is supplied by the publisher."""

    number: int
    folder: str
    label: str


def list_versions(spark: SparkSession, path: str) -> list[Version]:
    """List the versions published at ``path``, oldest first. Concurrently published versions share a number."""
    markers = [] if is_file(spark, path) else list_names(spark, f"{path}/_published")
    parsed_markers = (marker.split("-", 2) for marker in markers)
    return [
        Version(int(number), f"{path}/_versions/{folder}", label)
        for number, folder, label in parsed_markers
    ]


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version, or ``path`` itself if the table has no versions."""
    versions = list_versions(spark, path)
    return versions[-1].folder if versions else path


def publish_version(
    spark: SparkSession, path: str, write: Callable[[str], None], label: str = ""
) -> Version:
    """Call ``write`` with a new directory and publish it as the current version only if the write succeeds."""
    if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
        raise ValueError(
            f"a label is made of letters, digits, dots, dashes and underscores, unlike {label!r}"
        )
    folder = uuid.uuid4().hex
    write(f"{path}/_versions/{folder}")
    return _publish(spark, path, folder, label)


def restore_version(spark: SparkSession, path: str, number: int) -> Version:
    """Atomically republish an earlier version under a new version number, without copying its data."""
    folder = {
        version.number: version.folder for version in list_versions(spark, path)
    }.get(number)
    if not folder or not list_names(spark, folder):
        raise LookupError(f"{path} has no version {number}, or it has expired")
    return _publish(spark, path, folder.rpartition("/")[2], f"restored-{number}")


def _publish(spark: SparkSession, path: str, folder: str, label: str) -> Version:
    number = (
        max((version.number for version in list_versions(spark, path)), default=0) + 1
    )
    create_file(spark, f"{path}/_published/{number:010}-{folder}-{label}")
    return Version(number, f"{path}/_versions/{folder}", label)
