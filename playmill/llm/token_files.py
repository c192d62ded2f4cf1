"""Store a tokenised corpus as binary files that a trainer can memory-map.

A folder contains shards, ordered by document id, and a manifest that lists them:

``NAME.ids``
    The concatenated token ids of the shard's documents, as little-endian unsigned integers of 2 or 4 bytes.
``NAME.idx``
    A header, then the document boundaries in that array and the ``doc_id`` values, both Elias-Fano encoded.
``manifest``
    A Parquet table of ``name``, ``start`` (the token count of all earlier shards), ``n_docs`` and ``n_tokens``.

Each task attempt writes to unique file names, and the manifest lists only files from attempts that Spark committed.
A lost executor can therefore leave orphaned files, but the manifest never lists a partial or duplicate shard.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from playmill.llm.arrays import lengths_to_offsets, iter_segment_batches
from playmill.llm.elias_fano import EliasFano
from playmill.llm.frames import materialize, share, iter_text_slices
from playmill.llm.text_encoder import TextEncoder
from playmill.operators.partitioning import repartition_for_fan_out
from playmill.operators.ranking import with_preceding_aggregates
from playmill.sources.files import exists, qualify_path, open_task_filesystem

SHARD_TOKENS = 1 << 28
_MAX_SHARD_DOCS = 1 << 18
_TOKENS_PER_READ = 1 << 20

# Header fields: magic bytes, bytes per token id, minimum doc_id, and byte size of the encoded boundaries.
_HEADER_FORMAT = "<4sBqI"
_MAGIC_BYTES = b"EFT1"

# A batch of documents: doc_id values, lengths in tokens, and concatenated token ids.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class TokenShard:
    """Random access to the documents of one shard, given its path without the file extension."""

    def __init__(self, path: str):
        self._filesystem, self._path = open_task_filesystem(path)
        with self._filesystem.open_input_stream(f"{self._path}.idx") as stream:
            magic, width, self._lowest_id, boundaries_size = struct.unpack(
                _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
            )
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{path}.idx is no index of token ids")
            self.boundaries = EliasFano.from_bytes(stream.read(boundaries_size))
            self._id_gaps = EliasFano.from_bytes(stream.read())
        self._dtype = np.dtype(f"<u{width}")

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at this zero-based index in the shard."""
        return self.tokens(*self.boundaries.select([index, index + 1]).tolist())

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the shard's token ids in the range ``[start, end)``."""
        with self._filesystem.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at(
                (end - start) * self._dtype.itemsize, start * self._dtype.itemsize
            )
        return np.frombuffer(data, self._dtype, end - start)

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document. Null ids come first and are not stored."""
        non_null_ids = (
            self._id_gaps.select(np.arange(self._id_gaps.count)).view(np.int64)
            + self._lowest_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _write_shard(
    path: str, batches: Iterator[_EncodedBatch], width: int, shard_tokens: int
) -> tuple[int, int]:
    """Write batches until the shard is full or the input is exhausted, and return its document and token counts."""
    filesystem, path = open_task_filesystem(path)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_ids, lengths, n_docs, n_tokens = [], [], 0, 0
    with filesystem.open_output_stream(f"{path}.ids") as stream:
        for batch_doc_ids, batch_lengths, tokens in batches:
            stream.write(tokens.astype(f"<u{width}").tobytes())
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            lengths.append(batch_lengths)
            n_docs, n_tokens = n_docs + len(batch_doc_ids), n_tokens + len(tokens)
            if n_tokens >= shard_tokens or n_docs >= _MAX_SHARD_DOCS:
                break

    non_null_ids = np.concatenate(doc_ids)
    min_id = non_null_ids[0] if len(non_null_ids) else 0
    boundaries = EliasFano.of(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
    id_offsets = EliasFano.of((non_null_ids - min_id).view(np.uint64)).to_bytes()
    with filesystem.open_output_stream(f"{path}.idx") as stream:
        stream.write(
            struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, width, min_id, len(boundaries))
            + boundaries
            + id_offsets
        )
    return n_docs, n_tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode every text, append ``end_id``, write the ids in ascending ``doc_id`` order and return the manifest.

    A null or empty text is written as just ``end_id``. Every row is written, including duplicates; null ids come first,
    and ties on ``doc_id`` are broken by a hash of the text. Other columns are not stored. A shard is closed shortly
    after reaching ``shard_tokens`` tokens. Documents are never split or truncated, and empty input gives an empty
    manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    width = 2 if max(encoder.n_ids - 1, end_id) < 1 << 16 else 4
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = share(spark, encoder)

    def encode_batch(batch: pa.RecordBatch) -> _EncodedBatch:
        offsets, ids = broadcast_encoder.value.encode(batch["text"])
        return (
            batch["doc_id"],
            np.diff(offsets) + 1,
            np.insert(ids, offsets[1:], end_id),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_batches = map(encode_batch, iter_text_slices(batches))
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"shard-{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}"
            n_docs, n_tokens = _write_shard(
                f"{folder}/{name}",
                chain([first_batch], encoded_batches),
                width,
                shard_tokens,
            )
            yield pa.record_batch(
                {"name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    keyed_docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards = materialize(
        sorted_docs.mapInArrow(
            write_partition, "name string, n_docs long, n_tokens long"
        )
    )
    manifest = with_preceding_aggregates(
        shards, [], ["name"], {"start": (F.sum, col("n_tokens"))}
    ).fillna({"start": 0})
    manifest.select("name", "start", "n_docs", "n_tokens").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``packed_ids``.

    ``packed_ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{folder}/{entry['name']}")
            doc_ids = shard.doc_ids()
            bounds = shard.boundaries.select(np.arange(len(shard) + 1)).view(np.int64)
            for start, stop in iter_segment_batches(bounds, _TOKENS_PER_READ):
                offsets = bounds[start : stop + 1]
                tokens = shard.tokens(offsets[0], offsets[-1]).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "packed_ids": [
                            ids.tobytes()
                            for ids in np.split(tokens, offsets[1:-1] - offsets[0])
                        ],
                    }
                )

    manifest = repartition_for_fan_out(spark.read.parquet(f"{folder}/manifest"))
    return manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, packed_ids binary"
    )
