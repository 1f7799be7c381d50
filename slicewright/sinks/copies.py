"""Immutable, content-addressed file copies that are unaffected by changes to the originals.

A copy consists of blocks that any number of tasks can write in parallel. Each block is named by its SHA-256,
so task retries and re-uploaded files are deduplicated. A single-block copy is just that block's file.
A multi-block copy is a manifest of its blocks, which ``TaskFiles`` opens as one file.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from slicewright.storage import JOINED_PREFIX, TaskFiles

BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class CopyStore:
    """A content-addressed block store rooted at the fully qualified path ``folder``."""

    folder: str

    def put_block(self, task_files: TaskFiles, content: bytes) -> str:
        """Write ``content`` as a block unless it already exists, and return its location."""
        digest = hashlib.sha256(content).hexdigest()
        location = f"{self.folder}/{digest[:2]}/{digest}"
        if task_files.entry(location).kind != "file":
            task_files.put(location, content)
        return location

    def join(self, task_files: TaskFiles, blocks: Sequence[tuple[str, int]]) -> str:
        """Write a manifest of ``blocks`` and return the location of the combined file.

        Each entry is a block's location and the number of bytes to use from it.
        """
        return JOINED_PREFIX + self.put_block(task_files, json.dumps(blocks).encode())


def compute_sha256(task_files: TaskFiles, location: str) -> str:
    """Return the SHA-256 digest of a copy's content. A multi-block copy requires one pass over its blocks."""
    if not location.startswith(JOINED_PREFIX):
        return location.rpartition("/")[2]
    digest = hashlib.sha256()
    for chunk in task_files.chunks(location):
        digest.update(chunk)
    return digest.hexdigest()
