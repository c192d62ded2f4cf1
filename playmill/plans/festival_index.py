"""Upserts and similarity search for the festival vector index."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    split,
    struct,
    try_divide,
)

from playmill.functions.vectors import vector_invalid_reason
from playmill.operators import cell_index
from playmill.operators.dense_search import DenseSearch
from playmill.operators.partitioning import repartition_for_fan_out
from playmill.operators.quantizer import TRAINING_VECTORS, ProductQuantizer
from playmill.operators.text_embedding import with_embedding
from playmill.plans.festivals import LINEUP_SEPARATOR
from playmill.scratch import checkpoint
from playmill.sources.batch_store import BatchStore, TableSpec, hash_bucketer

EMBEDDING_DIM = 512
DEFAULT_TOP_K = 5
LOW_RELEVANCE_THRESHOLD = 0.3
_SCORE_TOLERANCE = 1e-5

WRITES_SCHEMA = """
    vector_id string, write_seq bigint, written_at timestamp_ntz, embedding array<float>,
    metadata struct<nom: string, dates: string, lieu: string, billetterie: string, text: string>
"""
_ANSWER_COLUMNS = ("question_id", "rank", "vector_id", "score")


def _embedding_error() -> Column:
    return vector_invalid_reason("embedding", EMBEDDING_DIM)


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Keep the writes or questions that have a valid embedding."""
    return df.filter(_embedding_error().isNull())


def embed_documents(documents: DataFrame) -> DataFrame:
    """Embed each document's line-up and return ``vector_id, embedding, metadata``."""
    metadata = struct(
        "nom", "dates", "lieu", "billetterie", col("lineup_text").alias("text")
    )
    embedded = with_embedding(
        repartition_for_fan_out(documents), "lineup_text", EMBEDDING_DIM
    )
    return embedded.select("vector_id", "embedding", metadata.alias("metadata"))


def embed_questions(questions: DataFrame) -> DataFrame:
    """Embed question text in the same way that :func:`embed_documents` embeds line-ups."""
    return checkpoint(
        with_embedding(
            repartition_for_fan_out(questions.drop("embedding")),
            "question",
            EMBEDDING_DIM,
        )
    )


def latest_writes(valid_writes: DataFrame) -> DataFrame:
    """Deduplicate writes by ``vector_id``, keeping the one with the highest ``write_seq``."""
    latest = max_by(
        struct("write_seq", "written_at", "embedding", "metadata"), "write_seq"
    )
    return (
        valid_writes.groupBy("vector_id")
        .agg(latest.alias("latest"))
        .select("vector_id", "latest.*")
    )


def _to_items(writes: DataFrame) -> DataFrame:
    return writes.selectExpr(
        "vector_id item_id", "write_seq version", "embedding vector"
    )


def _to_queries(questions: DataFrame) -> DataFrame:
    return checkpoint(
        filter_valid_embeddings(questions).selectExpr(
            "question_id query_id", "embedding vector"
        )
    )


def _compute_upsert_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or newer incoming writes, plus ``withdrawn`` tombstones for the existing writes they replace."""
    new, old = (
        _to_items(writes).select(
            "item_id",
            struct("version", "vector", lit(is_tombstone).alias("withdrawn")).alias(
                name
            ),
        )
        for writes, name, is_tombstone in [
            (incoming, "new", False),
            (existing, "old", True),
        ]
    )
    changes = new.join(old, "item_id", "left").filter(
        "old IS NULL OR new.version > old.version"
    )
    return changes.select("item_id", inline(array_compact(array("new", "old"))))


@dataclass(frozen=True)
class FestivalIndex:
    """A persistent vector index with a log of every write received.

    Upserts are idempotent and independent of write order and batching. Once the IVF index is built, every upsert
    updates its cells in the same commit.
    """

    spark: SparkSession
    path: str

    def _store(self, build_id: int | None = None) -> BatchStore:
        """Return the backing store. Each IVF build has its own cells table, named after the batch that created it."""
        id_bucketer = hash_bucketer("vector_id")
        tables = {
            "vectors": TableSpec(WRITES_SCHEMA, latest_writes, id_bucketer),
            "log": TableSpec(
                "vector_id string, write_seq bigint, fault string",
                DataFrame.distinct,
                id_bucketer,
            ),
            "quantizer": TableSpec(
                "filing int, data binary",
                lambda df: df.orderBy(desc("filing")).limit(1),
            ),
        }
        if build_id is not None:
            entries_spec = cell_index.ENTRIES_SCHEMA, cell_index.latest_entries
            tables[f"cells_{build_id}"] = TableSpec(
                *entries_spec, lambda n_buckets: col("cell")
            )
        return BatchStore(self.spark, self.path, tables)

    def _filing(self) -> tuple[int, ProductQuantizer] | tuple[None, None]:
        latest = self._store().read("quantizer").first()
        return (
            (latest.filing, ProductQuantizer.from_bytes(latest.data))
            if latest
            else (None, None)
        )

    def _writes_of(self, keys: DataFrame) -> DataFrame:
        """Look up the stored writes for each ``vector_id`` in ``keys``, reading only the matching buckets."""
        store = self._store()
        ids = keys.select("vector_id")
        stored = store.segments("vectors", store.buckets_of("vectors", ids))
        return stored.join(ids.distinct(), "vector_id", "left_semi")

    def upsert(self, writes: DataFrame) -> None:
        """Upsert a batch of writes. Writes with an invalid embedding are logged but not applied."""
        build_id, quantizer = self._filing()
        store = self._store(build_id)
        updates = {
            "vectors": filter_valid_embeddings(writes),
            "log": writes.select(
                "vector_id", "write_seq", _embedding_error().alias("fault")
            ),
        }
        if quantizer:
            incoming = updates["vectors"] = checkpoint(
                latest_writes(updates["vectors"])
            )
            existing = latest_writes(self._writes_of(incoming))
            updates[f"cells_{build_id}"] = cell_index.entries(
                quantizer, _compute_upsert_changes(incoming, existing)
            )
        store.commit(store.next_batch(), **updates)

    def file_in_cells(self, training_vectors: int = TRAINING_VECTORS) -> None:
        """Train the quantizer on a sample and assign all vectors to IVF cells. Does nothing if the index is empty.

        Rebuild when the index has grown severalfold or its data distribution has drifted.
        """
        items = checkpoint(
            _to_items(self.vectors()).withColumn("withdrawn", lit(False))
        )
        if items.isEmpty():
            return
        quantizer = ProductQuantizer.fit(items, training_vectors)
        build_id = self._store().next_batch()
        quantizer_df = self.spark.createDataFrame(
            pa.table({"filing": [build_id], "data": [quantizer.to_bytes()]})
        )
        self._store(build_id).commit(
            build_id,
            quantizer=quantizer_df,
            **{f"cells_{build_id}": cell_index.entries(quantizer, items)},
        )

    def nearest(
        self, questions: DataFrame, k: int = DEFAULT_TOP_K, visits: int | None = None
    ) -> DataFrame:
        """Probe the ``visits`` cells nearest to each valid question and return ``question_id, rank, vector_id, score``.

        Uses the stored quantizer and reads only the probed cells. Falls back to exact search without an IVF index.
        """
        build_id, quantizer = self._filing()
        if not quantizer:
            return search(questions, self.vectors(), k).select(*_ANSWER_COLUMNS)
        ivf_index = cell_index.IvfIndex(
            quantizer, partial(self._store(build_id).segments, f"cells_{build_id}")
        )
        return ivf_index.search(_to_queries(questions), k, visits).toDF(
            *_ANSWER_COLUMNS
        )

    def described(self, results: DataFrame) -> DataFrame:
        """Join current festival metadata to search results, reading only the matching buckets and no embeddings."""
        results = checkpoint(results)
        latest_metadata = max_by("metadata", "write_seq").alias("metadata")
        return with_metadata(
            results,
            checkpoint(
                self._writes_of(results).groupBy("vector_id").agg(latest_metadata)
            ),
        )

    def vectors(self) -> DataFrame:
        """Return the latest write for each id."""
        return self._store().read("vectors")

    def write_counts(self) -> DataFrame:
        """Count the valid writes for each id as ``n_writes``."""
        accepted = self._store().read("log").filter(col("fault").isNull())
        return accepted.groupBy("vector_id").agg(count("*").alias("n_writes"))

    def report(self) -> DataFrame:
        """Count accepted writes, and rejected writes by reason."""
        outcome = coalesce("fault", lit("accepted")).alias("outcome")
        return (
            self._store().read("log").groupBy(outcome).agg(count("*").alias("n_writes"))
        )


def search(questions: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` festivals by cosine similarity for each valid question, with their metadata."""
    index = checkpoint(index)
    items = index.selectExpr("vector_id item_id", "embedding vector")
    results = DenseSearch(k, cosine=True, level_ties=True).run(
        _to_queries(questions), items
    )
    return with_metadata(results.toDF(*_ANSWER_COLUMNS), index)


def with_metadata(results: DataFrame, index: DataFrame) -> DataFrame:
    """Add the festival's name, dates, location, ticket URL and line-up to each search result."""
    return (
        results.join(index, "vector_id")
        .select(*_ANSWER_COLUMNS, "metadata.*")
        .withColumnRenamed("text", "lineup_text")
    )


def compute_recall(results: DataFrame, exact_results: DataFrame) -> DataFrame:
    """Return overall recall as one row. A result is a hit if it reaches its question's lowest exact score."""
    exact_stats = exact_results.groupBy("question_id").agg(
        F.min("score").alias("least"), count("*").alias("n_exact")
    )
    is_hit = col("score") >= col("least") - _SCORE_TOLERANCE
    by_question = exact_stats.join(results, "question_id", "left").groupBy(
        "question_id", "n_exact"
    )
    return by_question.agg(count_if(is_hit).alias("n_good")).agg(
        count("*").alias("n_questions"),
        try_divide(F.sum("n_good"), F.sum("n_exact")).alias("recall"),
    )


def flag_low_relevance(
    questions: DataFrame, results: DataFrame, threshold: float = LOW_RELEVANCE_THRESHOLD
) -> DataFrame:
    """Flag questions whose top score is below ``threshold`` and whose artist is in none of the returned line-ups."""
    in_lineup = array_contains(
        split(lower("lineup_text"), LINEUP_SEPARATOR), lower("artist_name")
    )
    return (
        results.join(questions.select("question_id", "artist_name"), "question_id")
        .groupBy("question_id")
        .agg(
            min_by("score", "rank").alias("top_score"),
            (count_if(in_lineup) > 0).alias("artist_found"),
        )
        .withColumn(
            "low_relevance", (col("top_score") < threshold) & ~col("artist_found")
        )
    )
