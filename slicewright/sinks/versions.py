"""Publish outputs as numbered versions.

A run writes to a new folder ``<target>/v<number>-<id>`` and adds a marker file on completion. The
current version is the latest folder with a marker, so readers never see partial or stale files and
a rerun never has to delete existing data under the target, regardless of who wrote it.
Expiring old versions is left to storage retention policies. Only one job may write to a target at a time.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from slicewright.storage import OwnFolder, glob_paths, qualify_location, touch

_PUBLISHED_MARKER = "_PUBLISHED"


def versions(spark: SparkSession, target: str) -> dict[int, str]:
    """Return the published version folders keyed by version number, oldest first."""
    folders = map(
        posixpath.dirname, glob_paths(spark, target, f"v[0-9]*-*/{_PUBLISHED_MARKER}")
    )
    return {
        int(posixpath.basename(folder)[1:].partition("-")[0]): folder
        for folder in folders
    }


def current_version(spark: SparkSession, target: str) -> str:
    """Return the folder of the latest published version."""
    published = versions(spark, target)
    if not published:
        raise FileNotFoundError(f"nothing has been published under {target}")
    return published[max(published)]


@contextmanager
def new_version(spark: SparkSession, target: str) -> Iterator[OwnFolder]:
    """Yield a new version folder, publishing it on success and removing it on failure."""
    version_no = max(versions(spark, target), default=-1) + 1
    folder = OwnFolder(spark, f"{target}/v{version_no:010d}-{uuid.uuid4().hex[:8]}")
    try:
        yield folder
    except BaseException:
        folder.remove()
        raise
    touch(spark, f"{folder.location}/{_PUBLISHED_MARKER}")


@contextmanager
def named_version(spark: SparkSession, target: str, name: str) -> Iterator[str]:
    """Yield the version folder identified by ``name``, publishing it on success.

    Reuses the current version if its name matches, otherwise uses the next. It may hold output from an interrupted run.
    """
    target = qualify_location(spark, target)
    published = versions(spark, target)
    version_no = max(published, default=-1)
    folder = published.get(version_no, "")
    if not folder.endswith(f"-{name}"):
        folder = f"{target}/v{version_no + 1:010d}-{name}"
    yield folder
    touch(spark, f"{folder}/{_PUBLISHED_MARKER}")
