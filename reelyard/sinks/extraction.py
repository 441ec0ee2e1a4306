"""Extract archive members to regular files, grouped by extension."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from reelyard.filesystem import resolve_task_filesystem
from reelyard.sources.archives import (
    Member,
    MemberFormat,
    chunks,
    scan_archives,
    storage_access,
)

_MAX_NAME_CHARACTERS = 100


def extract_members(files: DataFrame, output_uri: str) -> DataFrame:
    """Extract every archive member in the landing ``files`` under ``output_uri``.

    Returns each member's ``stored_as``, ``size_bytes`` and ``sha256``, along with any scan notices.
    Writes are idempotent: a retried task overwrites the same files.
    """
    fields = (
        ("stored_as", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
    )
    write = partial(_write_member, output_uri)
    return scan_archives(
        files, MemberFormat(lambda name: True, write, fields, has_effects=True)
    )


def build_output_name(file_path: str, member_name: str) -> str:
    """Return ``<extension>/<digest>-<base name>``, sanitized to prevent path traversal.

    The digest avoids collisions between members with the same name in different archives or directories.
    """
    basename = re.sub(r"[^A-Za-z0-9._-]", "_", member_name.rpartition("/")[2])[
        -_MAX_NAME_CHARACTERS:
    ]
    stem, _, extension = basename.rpartition(".")
    digest = hashlib.sha256(f"{file_path}\0{member_name}".encode()).hexdigest()[:32]
    return f"{extension if stem and extension else 'no_extension'}/{digest}-{basename}"


def _write_member(output_uri: str, member: Member) -> Iterator[tuple[str, int, str]]:
    name = build_output_name(member.file_path, member.name)
    with storage_access():
        filesystem, root = resolve_task_filesystem(output_uri)
        folder = f"{root}/{name.partition('/')[0]}"
        temp_path, size, digest = f"{folder}/.{uuid.uuid4().hex}", 0, hashlib.sha256()
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks(member):
                size += stream.write(chunk)
                digest.update(chunk)
        filesystem.move(temp_path, f"{root}/{name}")
    yield f"{output_uri}/{name}", size, digest.hexdigest()
