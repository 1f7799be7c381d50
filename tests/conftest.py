import json
import os
import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from slicewright.scratch import scratch_scope
from slicewright.session import (
    BROADCAST_BYTES_KEY,
    SEGMENT_BYTES_KEY,
    SEGMENT_ROWS_KEY,
    build_session,
)
from slicewright.storage import TaskFiles
from tests import awkward

pytest.register_assert_rewrite("tests.compare")

# Thresholds low enough that a few rows exercise the code paths for terabyte-scale input.
LARGE_INPUT_CONF = {
    SEGMENT_ROWS_KEY: 12,
    SEGMENT_BYTES_KEY: 200,
    BROADCAST_BYTES_KEY: 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.unix.domain.socket.enabled": "true",
        # Use a non-UTC zone with daylight saving time: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry each failed task once to mimic a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_INPUT_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_INPUT_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def task_files(monkeypatch):
    """Return a function that patches ``TaskFiles.of`` so tasks access files through a given subclass."""
    return lambda subclass: monkeypatch.setattr(
        TaskFiles, "of", classmethod(lambda *_: subclass({}))
    )


@pytest.fixture
def locked_paths(task_files):
    """Prevent tasks from opening or listing paths named ``locked``. File permissions wouldn't stop a superuser."""

    class RestrictedTaskFiles(TaskFiles):
        def open(self, location):
            return super().open(self.checked(location))

        def below(self, location):
            return super().below(self.checked(location))

        def checked(self, location):
            if location.rpartition("/")[2].partition(".")[0] == "locked":
                raise PermissionError("no access")
            return location

    task_files(RestrictedTaskFiles)


@pytest.fixture
def reads(task_files, tmp_path_factory):
    """Yield a function that returns the file reads made by tasks since its last call, as ``(location, bytes, task)``."""
    log_path = tmp_path_factory.mktemp("reads") / "journal"
    log_path.touch()

    class RecordingTaskFiles(TaskFiles):
        @contextmanager
        def open(self, location):
            def read_at(n_bytes: int, offset: int) -> bytes:
                with log_path.open("a") as log_writer:
                    log_writer.write(
                        json.dumps(
                            [location, n_bytes, TaskContext.get().taskAttemptId()]
                        )
                        + "\n"
                    )
                return file.read_at(n_bytes, offset)

            with super().open(location) as file:
                yield SimpleNamespace(read_at=read_at, size=file.size)

    task_files(RecordingTaskFiles)
    with log_path.open() as log_reader:
        yield lambda: list(map(json.loads, log_reader))


@pytest.fixture
def counted(spark):
    """Return a function that wraps a DataFrame and pairs it with an accumulator counting the rows read."""

    def with_row_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return with_row_counter


@pytest.fixture
def mounts(spark, tmp_path):
    """Create a session whose own config mounts ``tmp_path`` under ``viewfs`` and a Hadoop-only URI scheme."""
    session = spark.newSession()
    mount_table = f"t{uuid.uuid4().hex}"
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    session.conf.set(
        "fs.elsewhere.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    return SimpleNamespace(
        spark=session,
        viewfs=f"viewfs://{mount_table}/data",
        elsewhere=f"elsewhere://{mount_table}/data",
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_rows_by_table(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.SCHEMAS, [])
    )
