"""Builders for small test inputs. All names, lines and archives are synthetic."""

from __future__ import annotations

import io
import json
import random
import tarfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa

START = datetime(2025, 12, 1)
LISTENS_SCHEMA = (
    "user_name string, listened_at timestamp_ntz, artist_name string, track_name string"
)
REQUESTS_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, endpoint string, user_ref string, item_id bigint, max_rows int,
    page_no int, search_text string, filter_liked boolean
"""


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_listen_line(
    user: str | None,
    track: str | None,
    listened_at: object = 1_700_000_000,
    artist: str | None = "Ana",
) -> str:
    metadata = {"track_name": track, "artist_name": artist}
    return json.dumps(
        {"user_name": user, "listened_at": listened_at, "track_metadata": metadata}
    )


def make_requests(*requests: dict) -> list[dict]:
    return [
        {"request_id": request_id, "requested_at": START, **fields}
        for request_id, fields in enumerate(requests)
    ]


def make_tar_bytes(members: list[tuple[str, bytes | None]]) -> bytes:
    """Build a tar archive from ``(path, content)`` pairs. Members with ``None`` content become symlinks."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for path, content in members:
            entry = tarfile.TarInfo(path)
            if content is None:
                entry.type, entry.linkname = tarfile.SYMTYPE, "elsewhere"
            entry.size = len(content or b"")
            archive.addfile(entry, io.BytesIO(content or b""))
    return buffer.getvalue()


def zstd_compress(content: bytes) -> bytes:
    return pa.compress(content, "zstd", asbytes=True)


def write_files(root: Path, contents: dict[str, bytes | str]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def generate_library_events(seed: int, n_events: int = 900) -> list[tuple]:
    """Generate out-of-order library events with low-cardinality keys, missing values and extra duplicate rows."""
    rng = random.Random(seed)
    event_types = [
        "like",
        "unlike",
        "add_track",
        "remove_track",
        "create_playlist",
        "rename_playlist",
        "delete_playlist",
        "Like",
    ]
    events = [
        (
            3 * i,
            at_minute(i + rng.randrange(-40, 40)),
            rng.choice(["relay", "relay", "ana", "Ana", ""]),
            rng.choices(event_types, [8, 4, 14, 4, 2, 2, 1, 1])[0],
            rng.choice(["p", "q", "r", "", None]),
            rng.choice([f"name {i}", "", None]),
            rng.choice([*range(6), None]),
            rng.choice([(f"artist {i}", None, f"key {i}"), None]),
        )
        for i in range(n_events)
    ]
    events += rng.sample(events, n_events // 5)
    return rng.sample(events, len(events))
