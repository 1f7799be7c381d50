"""File system access: via Hadoop on the driver during planning, and via Arrow inside tasks."""

import json
import os
import re
import stat
import time
import uuid
from bisect import bisect_right
from collections.abc import Generator, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import accumulate, groupby, islice
from typing import NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

READ_BYTES = 4 << 20
# Opening a file or listing a folder takes about as long as reading this many bytes.
OPEN_COST_BYTES = 1 << 16

# Location prefix marking a manifest file that lists the blocks of a ``JoinedFile``.
JOINED_PREFIX = "joined:"

_LOCATION_PATTERN = re.compile(r"(?s)([^:/]+):(?://([^/]*))?(.*)")
_S3_SCHEMES = ("s3", "s3a", "s3n")
_OBJECT_SCHEMES = ("gs", "abfs", "abfss", *_S3_SCHEMES)
_TASK_SCHEMES = ("file", "hdfs", *_OBJECT_SCHEMES)
# Other stores return a folder's entire listing at once, whichever Hadoop API is used.
_PAGING_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "ofs", "o3fs", *_OBJECT_SCHEMES)
_TASK_CONF_PATTERN = r"^(fs\.s3a\..*(key|token|endpoint|region|ssl\.enabled)$|dfs\.)"
# Hadoop credential settings that can't be passed to Arrow, by scheme.
_HADOOP_CREDENTIAL_PATTERNS = {
    "gs": r"^(fs\.gs|google\.cloud)\.auth\.",
    "abfs": r"^fs\.azure\.account\.",
    "abfss": r"^fs\.azure\.account\.",
}
_KIND_BY_FILE_TYPE = {
    fs.FileType.File: "file",
    fs.FileType.Directory: "folder",
    fs.FileType.NotFound: "missing",
}
_SECOND_NS = 10**9
_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_HADOOP_STATUS = "org.apache.hadoop.fs.FileStatus"
_STATUS_PAGE = 20_000
_LISTING_BATCH_SIZE = 256
# FileStatus fields whose getters may make another request to the store, or throw.
_IGNORED_STATUS_FIELDS = {"owner", "group", "permission", "symlink"}
# Maps Hadoop S3A settings to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class Entry(NamedTuple):
    """File system metadata for a path. ``kind`` is ``file``, ``folder``, ``other`` or ``missing``.

    A file's ``stamp`` combines its size, exact mtime and inode, and survives a rename. A writer can restore an
    old mtime but not the ``token``, so a file with the same stamp and token is unchanged. The token is None
    if the store provides none, or while a clock with one-second resolution may not have advanced yet.
    """

    kind: str
    n_bytes: int | None = None
    modified_ms: int | None = None
    inode: str | None = None
    stamp: str | None = None
    token: int | None = None

    @classmethod
    def of_file(
        cls, n_bytes: int, modified_ns: int, changed_ns: int | None, inode: int = 0
    ) -> Self:
        if (
            changed_ns
            and not changed_ns % _SECOND_NS
            and time.time_ns() < changed_ns + 2 * _SECOND_NS
        ):
            changed_ns = None
        stamp = f"{n_bytes}:{modified_ns}:{inode}"
        return cls(
            "file",
            n_bytes,
            modified_ns // 10**6,
            str(inode) if inode else None,
            stamp,
            changed_ns,
        )

    @classmethod
    def of_remote_file(cls, location: str, n_bytes: int, modified_ns: int) -> Self:
        """Build an entry for a remote file. Object stores assign the mtime, so there it also serves as the token."""
        return cls.of_file(
            n_bytes,
            modified_ns,
            modified_ns if get_scheme(location) in _OBJECT_SCHEMES else None,
        )

    @classmethod
    def of_local(cls, path: bytes) -> Self:
        try:
            file_stat = os.stat(path)
        except (FileNotFoundError, NotADirectoryError):
            return cls("missing")
        if not stat.S_ISREG(file_stat.st_mode):
            return cls("folder" if stat.S_ISDIR(file_stat.st_mode) else "other")
        return cls.of_file(
            file_stat.st_size,
            file_stat.st_mtime_ns,
            file_stat.st_ctime_ns,
            file_stat.st_ino,
        )

    @classmethod
    def of_status(cls, location: str, status) -> Self:
        """Build an entry from a Hadoop FileStatus, which is None for a missing path."""
        if status is None or status.isDirectory():
            return cls("missing" if status is None else "folder")
        return cls.of_remote_file(
            location, status.getLen(), status.getModificationTime() * 10**6
        )


def get_scheme(location: str) -> str:
    return _LOCATION_PATTERN.match(location)[1]


def get_path(location: str) -> str:
    """Return a qualified location without its scheme and authority."""
    return _LOCATION_PATTERN.match(location)[3]


def _get_scheme_and_authority(location: str) -> tuple[str, str | None]:
    return _LOCATION_PATTERN.match(location).group(1, 2)


def _get_hadoop_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, _HADOOP_PATH)(location)
    return path.getFileSystem(_get_hadoop_conf(spark)), path


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


@contextmanager
def _translate_java_errors() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise OSError(error.java_exception.getMessage()) from error


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return ``location`` with its scheme, so that it resolves the same way on every machine.

    A ``viewfs`` mount is resolved to its underlying file system.
    """
    with _translate_java_errors():
        filesystem, path = _get_hadoop_fs_and_path(spark, location)
        path = filesystem.makeQualified(path)
        location = path.toString()
        if get_scheme(location) != "viewfs":
            return location
        while not filesystem.exists(path):
            path = path.getParent()
        suffix = location.removeprefix(path.toString()).lstrip("/")
        resolved = filesystem.resolvePath(path).toString()
        return f"{resolved.rstrip('/')}/{suffix}" if suffix else resolved


def is_task_accessible(spark: SparkSession, location: str) -> bool:
    """Return whether ``TaskFiles`` has the same access to a qualified location as the session."""
    scheme = get_scheme(location)
    if scheme in _HADOOP_CREDENTIAL_PATTERNS:
        return (
            _get_hadoop_conf(spark)
            .getValByRegex(_HADOOP_CREDENTIAL_PATTERNS[scheme])
            .isEmpty()
        )
    return scheme in _TASK_SCHEMES


def require_task_accessible(spark: SparkSession, location: str) -> str:
    """Qualify an output location for plain files. Raises ``ValueError`` if tasks can't write to its scheme."""
    if "://" not in location or get_scheme(location) in ("viewfs", *_TASK_SCHEMES):
        location = qualify_location(spark, location)
    if get_scheme(location) not in _TASK_SCHEMES:
        raise ValueError(
            f"plain files are written under the schemes {', '.join(_TASK_SCHEMES)}: {location}"
        )
    return location


def get_file_status(spark: SparkSession, location: str):
    """Return a path's Hadoop FileStatus, or None if it doesn't exist. Raises ``OSError`` if access fails."""
    with _translate_java_errors():
        filesystem, path = _get_hadoop_fs_and_path(spark, location)
        return filesystem.getFileStatus(path) if filesystem.exists(path) else None


def entry_at(spark: SparkSession, location: str) -> Entry:
    """Return the metadata for a qualified location, as seen by the session."""
    if get_scheme(location) == "file":
        return Entry.of_local(get_path(location).encode())
    return Entry.of_status(location, get_file_status(spark, location))


class HadoopFolderLister:
    """Lists folders using the session's Hadoop file systems.

    A JVM round trip costs more than listing a small folder, so each call lists several folders
    and the child statuses are transferred in batches as JSON.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._settings = _get_hadoop_conf(spark)
        self._systems = {}
        self._status = spark._jvm.Class.forName(_HADOOP_STATUS)
        self._as_paths = getattr(
            spark._jvm, "org.apache.hadoop.util.StringUtils"
        ).stringToPath
        self._one, self._many = map(
            _create_status_mapper(spark).writerFor,
            (self._status, self._status.arrayType()),
        )

    def below_each(
        self, locations: Iterable[str]
    ) -> Iterator[Iterable[tuple[str, Entry]]]:
        """Yield the children of each qualified location in order, as ``(name, entry)`` pairs.

        Iterating over an inaccessible folder's children raises ``OSError``. The batch size is adaptive:
        the larger the previous folders were, the fewer are listed at once.
        """
        for (scheme, _), store_locations in groupby(
            locations, _get_scheme_and_authority
        ):
            batch_size = 1
            while group := list(islice(store_locations, batch_size)):
                if scheme in _PAGING_SCHEMES:
                    yield from map(self._paged, group)
                    continue
                n_children = yield from self._together(group)
                batch_size = max(
                    min(
                        2 * batch_size,
                        _LISTING_BATCH_SIZE,
                        batch_size * _STATUS_PAGE // (n_children + 1),
                    ),
                    1,
                )

    def _together(
        self, group: list[str]
    ) -> Generator[Iterable[tuple[str, Entry]], None, int]:
        """List folders in one call, yield each folder's children and return the total child count.

        Falls back to listing folders individually if the call fails or returns too many entries.
        """
        children = {get_path(location).rstrip("/"): [] for location in group}
        n_children = 0
        try:
            statuses = self._system(group[0]).listStatus(
                self._as_paths(to_java_string_array(self._spark, group))
            )
            if is_listed := (n_children := len(statuses)) <= _STATUS_PAGE:
                for status in json.loads(self._many.writeValueAsString(statuses)):
                    children[get_path(status["path"]).rpartition("/")[0]].append(
                        _parse_child_status(group[0], status)
                    )
        except (Py4JJavaError, KeyError):
            is_listed = False
        for location in group:
            yield (
                children[get_path(location).rstrip("/")]
                if is_listed
                else self._alone(location)
            )
        return n_children

    def _alone(self, location: str) -> Iterator[tuple[str, Entry]]:
        jvm = self._spark._jvm
        with _translate_java_errors():
            statuses = self._system(location).listStatus(self._path(location))
        for start in range(0, len(statuses), _STATUS_PAGE):
            page = jvm.java.lang.reflect.Array.newInstance(
                self._status, min(_STATUS_PAGE, len(statuses) - start)
            )
            jvm.System.arraycopy(statuses, start, page, 0, len(page))
            yield from (
                _parse_child_status(location, status)
                for status in json.loads(self._many.writeValueAsString(page))
            )

    def _paged(self, location: str) -> Iterator[tuple[str, Entry]]:
        """List a folder lazily, so a store that supports pagination never returns the full listing at once."""
        with _translate_java_errors():
            statuses = self._system(location).listStatusIterator(self._path(location))
            while statuses.hasNext():
                yield _parse_child_status(
                    location, json.loads(self._one.writeValueAsString(statuses.next()))
                )

    def _path(self, location: str):
        return getattr(self._spark._jvm, _HADOOP_PATH)(location)

    def _system(self, location: str):
        if (cache_key := _get_scheme_and_authority(location)) not in self._systems:
            self._systems[cache_key] = self._path(location).getFileSystem(
                self._settings
            )
        return self._systems[cache_key]


def to_java_string_array(spark: SparkSession, texts: list[str]):
    """Build a Java string array in one transfer. Passing a Python list costs a Py4J call per element."""
    mapper = getattr(spark._jvm, "com.fasterxml.jackson.databind.ObjectMapper")()
    return mapper.readValue(
        json.dumps(texts), spark._jvm.Class.forName("java.lang.String").arrayType()
    )


def _parse_child_status(folder: str, status: dict) -> tuple[str, Entry]:
    file_entry = Entry.of_remote_file(
        folder, status["len"], status["modificationTime"] * 10**6
    )
    return status["path"].rpartition("/")[2], (
        Entry("folder") if status["directory"] else file_entry
    )


def _create_status_mapper(spark: SparkSession):
    """Create a Jackson mapper that serializes common FileStatus properties and omits store-specific ones."""

    def jackson_class(name: str):
        return getattr(spark._jvm, f"com.fasterxml.jackson.{name}")

    path_class, status_class = map(
        spark._jvm.Class.forName, (_HADOOP_PATH, _HADOOP_STATUS)
    )
    mapper = jackson_class("databind.ObjectMapper")().configure(
        jackson_class("databind.MapperFeature").USE_STATIC_TYPING, True
    )
    ignored_properties = jackson_class(
        "annotation.JsonIgnoreProperties$Value"
    ).forIgnoredProperties(_IGNORED_STATUS_FIELDS)
    mapper.configOverride(status_class).setIgnorals(ignored_properties)
    serializer = jackson_class("databind.ser.std.ToStringSerializer").instance
    return mapper.registerModule(
        jackson_class("databind.module.SimpleModule")().addSerializer(
            path_class, serializer
        )
    )


def read_blocks(
    spark: SparkSession, location: str, block_bytes: int = READ_BYTES
) -> Iterator[bytes]:
    """Read a file block by block using the session's Hadoop file system."""
    with _translate_java_errors():
        filesystem, path = _get_hadoop_fs_and_path(spark, location)
        stream = filesystem.open(path)
        try:
            while block := stream.readNBytes(block_bytes):
                yield bytes(block)
        finally:
            stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def literal(location: str) -> str:
    """Escape the glob metacharacters in ``location``, for readers that expand globs."""
    return re.sub(r"([][{}*?\\])", r"\\\1", location)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    filesystem, path = _get_hadoop_fs_and_path(
        spark, f"{literal(qualify_location(spark, folder))}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    filesystem, path = _get_hadoop_fs_and_path(spark, location)
    filesystem.createNewFile(path)


class OwnFolder:
    """A folder created and owned by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = qualify_location(spark, location)
        self._spark = spark
        self._system, self._path = _get_hadoop_fs_and_path(spark, self.location)
        if self._system.exists(self._path):
            raise FileExistsError(self.location)
        self._system.mkdirs(self._path)

    def rename(self, location: str, child: str = "") -> None:
        """Move the folder, or its ``child``, to a final location that must not exist, and release ownership of it."""
        destination = self._hadoop_path(qualify_location(self._spark, location))
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._hadoop_path(f"{self.location}/{child}"), destination
        ):
            raise FileExistsError(location)

    def try_to_move(self, location: str) -> None:
        """Move the folder to a qualified ``location`` if a native rename is possible; otherwise leave it in place."""
        if _LOCATION_PATTERN.match(location).group(1, 2) != _LOCATION_PATTERN.match(
            self.location
        ).group(1, 2):
            return
        try:
            if get_scheme(location) == "file":
                # Hadoop's rename would fall back to copying across devices.
                os.rename(get_path(self.location).encode(), get_path(location).encode())
            else:
                self.rename(location)
        except (OSError, Py4JJavaError):
            return
        self.location, self._path = location, self._hadoop_path(location)

    def remove(self, child: str = "") -> None:
        """Remove the folder, or only its ``child``."""
        self._system.delete(self._hadoop_path(f"{self.location}/{child}"), True)

    def _hadoop_path(self, location: str):
        return getattr(self._spark._jvm, _HADOOP_PATH)(location)


class JoinedFile(AbstractContextManager):
    """Reads stored blocks as one concatenated file. Each block is a location and the number of bytes to use."""

    def __init__(self, files: "TaskFiles", blocks: list[tuple[str, int]]):
        self._files = files
        self._locations = [location for location, _ in blocks]
        self._starts = list(accumulate((n_bytes for _, n_bytes in blocks), initial=0))

    def size(self) -> int:
        return self._starts[-1]

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        chunks = []
        end = min(offset + n_bytes, self.size())
        while offset < end:
            block_index = bisect_right(self._starts, offset) - 1
            chunk_end = min(end, self._starts[block_index + 1])
            with self._files.open(self._locations[block_index]) as block:
                chunks.append(
                    block.read_at(
                        chunk_end - offset, offset - self._starts[block_index]
                    )
                )
            offset = chunk_end
        return b"".join(chunks)

    def __exit__(self, *_) -> None:
        """No-op: each block is closed as soon as it has been read."""


class TaskFiles:
    """Opens qualified locations inside a task, with one connection per file system.

    S3 endpoints and credentials and HDFS name services are taken from ``hadoop_conf``, so that
    tasks access the same files as the session.
    """

    def __init__(self, hadoop_conf: Mapping[str, str]):
        self._settings = dict(hadoop_conf)
        self._systems = {}
        self._joined = {}

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        conf = _get_hadoop_conf(spark)
        keys = conf.getValByRegex(_TASK_CONF_PATTERN).keySet().toString()[1:-1]
        return cls({key: conf.get(key) for key in keys.split(", ") if key})

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _LOCATION_PATTERN.match(location).groups("")
        if (scheme, authority) not in self._systems:
            self._systems[scheme, authority] = self._connect(scheme, authority)
        filesystem, base_path = self._systems[scheme, authority]
        return filesystem, base_path.rstrip("/") + path

    def _connect(self, scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
        if scheme == "hdfs":
            host = f"{scheme}://{authority}" if authority else "default"
            return fs.HadoopFileSystem(host, port=0, extra_conf=self._settings), ""
        if scheme not in _S3_SCHEMES:
            return fs.FileSystem.from_uri(f"{scheme}://{authority}/")

        def get_s3_setting(name: str) -> str | None:
            return self._settings.get(
                f"fs.s3a.bucket.{authority}.{name}",
                self._settings.get(f"fs.s3a.{name}"),
            )

        options = {
            option: get_s3_setting(name)
            for name, option in _S3_OPTIONS.items()
            if get_s3_setting(name)
        }
        protocol = (
            "http" if get_s3_setting("connection.ssl.enabled") == "false" else "https"
        )
        return fs.S3FileSystem(scheme=protocol, **options), authority

    def entry(self, location: str) -> Entry:
        if get_scheme(location) == "file":
            return Entry.of_local(get_path(location).encode())
        filesystem, path = self.resolve(location)
        return self._described(location, filesystem.get_file_info(path))

    def below(self, location: str) -> Iterator[tuple[str, Entry]]:
        """Yield ``(name, entry)`` for each child of a folder, or nothing if the folder is missing.

        Local and mounted folders are listed lazily. For any other, Arrow returns the full listing at once.
        """
        if get_scheme(location) != "file":
            filesystem, path = self.resolve(location)
            for info in filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                yield info.base_name, self._described(location, info)
        elif self.entry(location).kind != "missing":
            with os.scandir(get_path(location).encode()) as children:
                for child in children:
                    entry = (
                        Entry("folder")
                        if child.is_dir(follow_symlinks=False)
                        else Entry.of_local(child.path)
                    )
                    if entry.kind != "missing":
                        yield child.name.decode(errors="replace"), entry

    @staticmethod
    def _described(location: str, info: fs.FileInfo) -> Entry:
        if info.is_file:
            return Entry.of_remote_file(location, info.size, info.mtime_ns or 0)
        return Entry(_KIND_BY_FILE_TYPE.get(info.type, "other"))

    def open(self, location: str) -> NativeFile | JoinedFile:
        if location.startswith(JOINED_PREFIX):
            if location not in self._joined:
                self._joined = {
                    location: JoinedFile(
                        self,
                        json.loads(self.read(location.removeprefix(JOINED_PREFIX))),
                    )
                }
            return self._joined[location]
        filesystem, path = self.resolve(location)
        return filesystem.open_input_file(path)

    def read(self, location: str) -> bytes:
        return b"".join(self.chunks(location))

    def put(self, location: str, content: bytes) -> None:
        """Write a file atomically."""
        filesystem, path = self.resolve(location)
        folder = path.rpartition("/")[0]
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path := f"{folder}/_{uuid.uuid4().hex}", compression=None
        ) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)

    def chunks(self, location: str) -> Iterator[bytes]:
        """Read a file in chunks of up to ``READ_BYTES``."""
        with self.open(location) as file:
            size = file.size()
            for start in range(0, size, READ_BYTES):
                yield file.read_at(min(READ_BYTES, size - start), start)
