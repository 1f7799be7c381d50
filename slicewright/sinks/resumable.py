"""Resumable file outputs, where a rerun writes only the missing files.

The version folder is named after a fingerprint of everything that determines its content, and files appear
in it only once complete. Output from an interrupted run is therefore valid, and the next run with the same
fingerprint writes the rest. Nothing is deleted, and completed files are never rewritten.
"""

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.scratch import PARQUET_OPTIONS, scratch_folder
from slicewright.sinks.files import FileNamer, build_manifest, write_files
from slicewright.sinks.versions import named_version
from slicewright.sources.files import FileSet, add_file_status
from slicewright.storage import (
    OwnFolder,
    literal,
    qualify_location,
    require_task_accessible,
    get_file_status,
)

_MANIFEST = "manifest"


def fingerprint(source: DataFrame | FileSet) -> str:
    """Return a fingerprint that changes with any file or row but ignores row order. A DataFrame is fully scanned."""
    if isinstance(source, FileSet):
        return source.fingerprint
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*source.columns, *map(F.isnull, source.columns)).cast(
        "decimal(20)"
    )
    return repr((source.dtypes, *source.agg(F.count("*"), F.sum(row_hash)).first()))


@dataclass(frozen=True)
class ResumableOutput:
    """An output version with ``files``, their ``manifest`` and any other tables. Temporary files go in ``staging``."""

    spark: SparkSession
    location: str
    staging: OwnFolder

    def whole_manifest(self) -> DataFrame | None:
        """Return the manifest from a previous run, or None if it or any of its files is missing."""
        if not self.has_table(_MANIFEST):
            return None
        manifest = self.read_table(_MANIFEST)
        missing_df = add_file_status(manifest.select("location"), is_direct=True).where(
            F.col("kind") != "file"
        )
        return manifest if missing_df.isEmpty() else None

    def write_files(
        self,
        pieces: DataFrame,
        keys: Sequence[str],
        order: str,
        name: FileNamer,
        names: Mapping[str, str],
        **options,
    ) -> DataFrame:
        """Write the missing files, then a manifest of all files with columns renamed according to ``names``."""

        def write_manifest(written_df: DataFrame) -> DataFrame:
            return self.write_table(build_manifest(written_df, names), _MANIFEST)

        resume_options = {
            "store": write_manifest,
            "staging": self.staging.location,
            "keep_existing": True,
        }
        return write_files(
            pieces,
            f"{self.location}/files",
            keys,
            order,
            name,
            **resume_options,
            **options,
        )

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to staging, and commit it unless a previous run already wrote the table."""
        df.write.options(**PARQUET_OPTIONS).parquet(f"{self.staging.location}/{name}")
        if not self.has_table(name):
            self.staging.rename(f"{self.location}/{name}", child=name)
        return self.spark.read.schema(df.schema).parquet(
            literal(f"{self.location}/{name}")
        )

    def has_table(self, name: str) -> bool:
        return get_file_status(self.spark, f"{self.location}/{name}") is not None

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal(f"{self.location}/{name}"))


@contextmanager
def resumable_output(
    spark: SparkSession, target: str, *identity: object
) -> Iterator[ResumableOutput]:
    """Yield the version of ``target`` keyed by ``identity``: the job, its input ``fingerprint`` and its settings."""
    target = require_task_accessible(spark, target)
    name = hashlib.sha256(repr(identity).encode()).hexdigest()[:16]
    with staging_folder(spark, target) as staging, named_version(
        spark, target, name
    ) as location:
        yield ResumableOutput(spark, location, staging)


@contextmanager
def staging_folder(spark: SparkSession, target: str) -> Iterator[OwnFolder]:
    """Yield a staging folder for temporary files that will be renamed into ``target``.

    It is placed in the shared scratch folder, so a killed run leaves no temporary files in the target. If
    files can't be renamed from there to the target, it falls back to a hidden folder in the target.
    """
    staging = OwnFolder(spark, f"{target}/_staging-{uuid.uuid4().hex}")
    try:
        staging.try_to_move(qualify_location(spark, scratch_folder(spark, "staging")))
        yield staging
    finally:
        staging.remove()
