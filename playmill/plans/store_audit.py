"""Object store inventory and checksum validation for catalogue archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from playmill.functions.text import unicode_pattern
from playmill.operators.partitioning import join_skewed_aggregate
from playmill.sources import store

STORE_PREFIXES = (
    store.METADATA_DUMPS_PREFIX,
    store.DAILY_DUMPS_PREFIX,
    "processed/",
    "models/",
)
MANIFEST_FILE_NAME = "SHA256SUMS"


def build_inventory(
    objects: DataFrame, prefixes: Sequence[str] = STORE_PREFIXES
) -> DataFrame:
    """Compute the object count and total size per prefix in a single pass over the keys and sizes."""

    def aggregate_prefix(prefix: str) -> Column:
        size = when(col("object_key").startswith(prefix), col("size_bytes"))
        return struct(
            lit(prefix).alias("prefix"),
            count(size).alias("n_objects"),
            zeroifnull(F.sum(size)).alias("total_bytes"),
        )

    inventory = objects.agg(
        array(*map(aggregate_prefix, prefixes)).alias("areas")
    ).select(inline("areas"))
    return inventory.withColumn(
        "size_gb",
        F.round(col("total_bytes").cast("decimal(20)") / 10**9, 2).cast("double"),
    )


def checksum_statuses(objects: DataFrame) -> DataFrame:
    """Validate each catalogue archive's checksum against the first matching line in its folder's manifest.

    The ``status`` is ``unchecked`` if there is no manifest, ``unlisted`` if no line contains the archive's name,
    and otherwise ``valid`` or ``invalid``.
    """
    archives = objects.filter(
        store.key_has_prefix_and_suffix(
            store.METADATA_DUMPS_PREFIX, store.METADATA_ARCHIVE_SUFFIX
        )
    )
    manifests = objects.filter(
        store.key_has_prefix_and_suffix(
            store.METADATA_DUMPS_PREFIX, f"/{MANIFEST_FILE_NAME}"
        )
    )
    expected_digests = _parse_manifest_entries(
        _with_folder_and_file_name(store.read_object_texts(manifests)),
        _with_folder_and_file_name(archives),
    )
    status = (
        when(col("has_manifest").isNull(), "unchecked")
        .when(col("expected_sha256").isNull(), "unlisted")
        .when(col("expected_sha256") == col("sha256"), "valid")
        .otherwise("invalid")
    )
    return (
        _with_folder_and_file_name(store.compute_object_digests(archives))
        .join(
            _with_folder_and_file_name(manifests).select(
                "folder", lit(True).alias("has_manifest")
            ),
            "folder",
            "left",
        )
        .join(expected_digests, ["folder", "file_name"], "left")
        .select(
            "object_key",
            "expected_sha256",
            col("sha256").alias("actual_sha256"),
            status.alias("status"),
        )
    )


def summarize_checksums(statuses: DataFrame) -> DataFrame:
    """Count archives per status; ``success`` is true only if none is invalid or unlisted."""
    status = col("status")
    return statuses.agg(
        *(
            count_if(status == name).alias(f"n_{name}")
            for name in ("valid", "invalid", "unlisted", "unchecked")
        ),
        (count_if(status.isin("invalid", "unlisted")) == 0).alias("success"),
    )


def _with_folder_and_file_name(objects: DataFrame) -> DataFrame:
    return objects.withColumns(
        {
            "folder": regexp_extract("object_key", "(?s)^.*/", 0),
            "file_name": substring_index("object_key", "/", -1),
        }
    )


def _parse_manifest_entries(manifests: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the digest from the first manifest line that contains each candidate archive name.

    Each line is exploded into substrings with the same lengths as the folder's archive names. This turns the
    substring match into an equi-join and avoids comparing every archive with every line in a large folder.
    """

    def extract_candidate_names(length: Column) -> Column:
        substrings = transform(
            sequence(lit(1), F.length("line")),
            lambda start: substr("line", start, length),
        )
        return F.filter(
            substrings,
            lambda name: name.endswith(store.METADATA_ARCHIVE_SUFFIX)
            & (F.length(name) == length),
        )

    name_lengths = archives.groupBy("folder").agg(
        collect_set(F.length("file_name")).alias("lengths")
    )
    lines = manifests.select(
        "folder", posexplode(split("text", r"\r\n?|\n")).alias("line_no", "line")
    )
    digest = regexp_extract("line", unicode_pattern(r"[^\s]+"), 0)
    return (
        join_skewed_aggregate(lines, name_lengths, "folder")
        .withColumn(
            "file_name", explode(flatten(transform("lengths", extract_candidate_names)))
        )
        .groupBy("folder", "file_name")
        .agg(min_by(digest, "line_no").alias("expected_sha256"))
    )
