"""Sanitize archive member paths into collision-free paths that are valid on any file system."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import accumulate

# File names are limited to 255 bytes, and object store keys to 1024 bytes including the output directory.
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 700


def normalize_path(path: str) -> str:
    """Remove empty and ``.`` components. Paths that normalize to the same value refer to the same file."""
    return "/".join(part for part in path.split("/") if part not in ("", "."))


def sanitize_member_paths(paths: Sequence[str]) -> list[str]:
    """Return a unique relative path for each input path, safe from path traversal.

    A path that is empty, too long, a duplicate or a parent directory of another path is truncated as needed and given
    a hash suffix.
    """
    safe_paths = list(map(_sanitize_path, paths))
    parent_dirs = {
        parent
        for path in safe_paths
        for parent in accumulate(path.split("/")[:-1], "{}/{}".format)
    }
    unique_paths: dict[str, None] = {}
    for index, path in enumerate(safe_paths):
        while path in parent_dirs or path in unique_paths:
            parent, sep, name = path.rpartition("/")
            path = parent + sep + _with_hash_suffix(name, index)
        unique_paths[path] = None
    return list(unique_paths)


def _sanitize_path(path: str) -> str:
    parts = [
        "%2E%2E" if part == ".." else part.replace("\0", "%00")
        for part in normalize_path(path).split("/")
    ]
    safe_path = "/".join(
        part if 0 < len(part.encode()) <= _MAX_NAME_BYTES else _with_hash_suffix(part)
        for part in parts
    )
    return (
        safe_path
        if len(safe_path.encode()) <= _MAX_PATH_BYTES
        else _with_hash_suffix(safe_path.replace("/", "%2F"))
    )


def _with_hash_suffix(name: str, salt: int = 0) -> str:
    digest = hashlib.sha256(f"{salt}:{name}".encode()).hexdigest()
    return f"{name.encode()[:200].decode(errors='ignore')}~{digest[:16]}"
