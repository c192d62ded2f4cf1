"""Compressed tar archives of the object store, read as streams inside tasks.

An archive counts whole or not at all, and no task holds more than a chunk of one. Unpacking reads it once into a
staging folder and moves the files into place if it proves whole. Lines that have gone downstream cannot be taken
back, so reading an archive as lines checks it in a pass of its own first.
"""

from __future__ import annotations

import hashlib
import json
import lzma
import posixpath
import re
import tarfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import IO, Any, TypeVar

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from playmill.sources import files
from playmill.sources.member_paths import normalize_path, sanitize_member_paths
from playmill.sources.store import StoredObject, map_objects
from playmill.sources.text_chunks import (
    CHUNK_BYTES,
    iter_line_chunks,
    read_object_lines,
)

_ARROW_CODECS = {"zst": "zstd", "gz": "gzip", "tgz": "gzip", "bz2": "bz2"}
# Arrow raises OSError both for damaged data and for a store that cannot be reached; the latter must fail the task.
_CODEC_ERROR_PATTERN = re.compile(
    "(ZSTD|zlib|bz2) .*failed|Truncated compressed stream"
)

_Result = TypeVar("_Result")


class _StrictTarInfo(tarfile.TarInfo):
    """Treats a missing or garbled header as damage, where ``tarfile`` would take it for the archive's end."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (
            tarfile.EmptyHeaderError,
            tarfile.TruncatedHeaderError,
            tarfile.InvalidHeaderError,
        ) as error:
            raise tarfile.ReadError(str(error)) from error


def _open_decompressed(raw: pa.NativeFile, key: str) -> IO[bytes]:
    extension = key.rpartition(".")[2]
    if extension == "xz":
        return lzma.open(raw)
    return (
        pa.CompressedInputStream(raw, _ARROW_CODECS[extension])
        if extension in _ARROW_CODECS
        else raw
    )


def _iter_regular_files(
    archive: StoredObject,
) -> Iterator[tuple[tarfile.TarInfo, IO[bytes]]]:
    with archive.open() as raw, _open_decompressed(raw, archive.key) as stream:
        with tarfile.open(
            fileobj=stream,
            mode="r|",
            tarinfo=_StrictTarInfo,
            encoding="utf-8",
            errors="replace",
        ) as tar:
            yield from (
                (entry, tar.extractfile(entry)) for entry in tar if entry.isreg()
            )
        # A cut in the padding after the last entry only shows at the end of the compressed stream.
        while stream.read(CHUNK_BYTES):
            pass


def _read_latest_entries(
    archive: StoredObject, read: Callable[[tarfile.TarInfo, IO[bytes]], _Result]
) -> list[_Result] | None:
    """What ``read`` makes of the last entry of each file; ``None`` if the archive is unreadable."""
    try:
        return list(
            {
                normalize_path(entry.name): read(entry, data)
                for entry, data in _iter_regular_files(archive)
            }.values()
        )
    except (tarfile.TarError, lzma.LZMAError, EOFError):
        return None
    except OSError as error:
        if _CODEC_ERROR_PATTERN.search(str(error)):
            return None
        raise


def _iter_text_chunks(archive: StoredObject) -> Iterator[dict[str, Any]]:
    offsets = _read_latest_entries(archive, lambda entry, _: entry.offset)
    wanted = set(offsets or ())
    yield {"readable": offsets is not None, "n_files": len(wanted)}
    for entry, content in _iter_regular_files(archive) if wanted else ():
        if entry.offset in wanted:
            yield from (
                {"member_path": entry.name, **chunk}
                for chunk in iter_line_chunks(content)
            )


def read_archive_lines(archives: DataFrame) -> DataFrame:
    """Return ``object_key, member_path, line_no, line`` for every text line of every readable archive.

    Each archive also has one row without a line, whose ``readable`` and ``n_files`` describe it.
    """
    fields = {"readable": pa.bool_(), "n_files": pa.int64(), "member_path": pa.string()}
    return read_object_lines(archives, _iter_text_chunks, fields)


def unpack_archives(
    archives: DataFrame, output: str, prefix: str, place: Callable[[str], str | None]
) -> DataFrame:
    """Write the files of each archive into a folder under ``output``, named by its key after ``prefix``.

    ``place`` gives a member's path inside that folder, or ``None`` to leave it out. The work is done when the
    result is computed. The result has ``object_key``, the ``outcome`` (``extracted``, ``skipped``, ``failed``)
    and, per written file, ``member_path, out_path, stored_path, member_bytes, sha256``; an archive that yields no
    file has one row with those null. ``stored_path`` is where the file lies: ``out_path``, if that can be written.

    A receipt is written after an archive's last file. Archives with a receipt are skipped and described from
    it, and the others are unpacked from the start, so a stopped run or a lost task can simply be repeated.
    """
    fields = {
        "outcome": pa.string(),
        "member_path": pa.string(),
        "out_path": pa.string(),
        "stored_path": pa.string(),
        "member_bytes": pa.int64(),
        "sha256": pa.string(),
    }
    return map_objects(
        archives,
        _Unpacker(files.qualify_path(archives.sparkSession, output), prefix, place),
        fields,
    )


@dataclass(frozen=True)
class _Unpacker:
    output: str
    prefix: str
    place: Callable[[str], str | None]

    def __call__(self, archive: StoredObject) -> list[dict[str, Any]]:
        filesystem, root = files.open_task_filesystem(self.output)
        [name] = sanitize_member_paths(
            [
                re.sub(
                    r"(?<=[^/])\.tar(\.\w+)?$",
                    "",
                    archive.key.removeprefix(self.prefix),
                )
            ]
        )
        receipt = f"{root}/_receipts/{sanitize_member_paths([f'{name}.json'])[0]}"

        written, outcome = _read_unpack_manifest(filesystem, receipt), "skipped"
        if written is None:
            staging = f"{root}/_staging/{uuid.uuid4().hex}"
            filesystem.create_dir(staging)
            try:
                written, outcome = (
                    self._unpack(archive, filesystem, staging, f"{root}/{name}"),
                    "extracted",
                )
            finally:
                filesystem.delete_dir(staging)
            if written is None:
                return [{"outcome": "failed"}]
            _copy_with_checksum(
                pa.BufferReader(json.dumps(written).encode()), filesystem, receipt
            )
        return [{"outcome": outcome, **member} for member in written or [{}]]

    def _unpack(
        self,
        archive: StoredObject,
        filesystem: pyarrow.fs.FileSystem,
        staging: str,
        folder: str,
    ) -> list[dict[str, Any]] | None:
        def stage(entry: tarfile.TarInfo, content: IO[bytes]) -> dict[str, Any] | None:
            out_path = self.place(entry.name)
            staged = f"{staging}/{entry.offset}"
            if out_path is None:
                return None
            copied = _copy_with_checksum(content, filesystem, staged)
            return {
                "member_path": entry.name,
                "out_path": out_path,
                "stored_path": staged,
                **copied,
            }

        entries = _read_latest_entries(archive, stage)
        if entries is None:
            return None
        members = list(filter(None, entries))
        for member, path in zip(
            members, sanitize_member_paths([member["out_path"] for member in members])
        ):
            filesystem.create_dir(posixpath.dirname(f"{folder}/{path}"))
            filesystem.move(member["stored_path"], f"{folder}/{path}")
            member["stored_path"] = path
        return members


def _read_unpack_manifest(
    filesystem: pyarrow.fs.FileSystem, path: str
) -> list[dict[str, Any]] | None:
    try:
        with filesystem.open_input_stream(path) as stream:
            return json.loads(stream.read())
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def _copy_with_checksum(
    content: IO[bytes], filesystem: pyarrow.fs.FileSystem, path: str
) -> dict[str, Any]:
    filesystem.create_dir(posixpath.dirname(path))
    digest, size = hashlib.sha256(), 0
    with filesystem.open_output_stream(path, compression=None) as target:
        while chunk := content.read(CHUNK_BYTES):
            target.write(chunk)
            digest.update(chunk)
            size += len(chunk)
    return {"member_bytes": size, "sha256": digest.hexdigest()}
