"""A persistent track index that assigns stable ids to new keys and incrementally updates their duplicate clusters.

Spelling variants are only matched within a *family*: a block, or a normalised name with no blocking key. New keys
cannot affect clusters outside their own families, so only those families are deduplicated again. This also handles
keys that merge two clusters, and blocks that grow past the size limit and lose their fuzzy matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, greatest, lit

from playmill.functions.track_keys import blocking_key, track_key
from playmill.operators.partitioning import (
    repartition_for_fan_out,
    join_skewed_aggregate,
)
from playmill.operators.ranking import with_row_number, top_k_per_group
from playmill.plans.dedup import (
    MAX_BLOCK_SIZE,
    SIMILARITY_THRESHOLD,
    TrackDedup,
    blocking_hash,
    with_normalized_names,
)
from playmill.scratch import checkpoint
from playmill.sources.batch_store import BatchStore, TableSpec, hash_bucketer

_KEYS_SCHEMA = """
    item_id bigint, track_key string, first_dump string, canonical_id bigint, canonical_key string,
    first_canonical_id bigint, family bigint, batch int
"""
_BATCHES_SCHEMA = "batch int, next_id bigint, n_redone bigint, n_written bigint"


def _latest_per_item(keys: DataFrame) -> DataFrame:
    return top_k_per_group(keys, 1, ["item_id"], [desc("batch")]).drop("rank")


@dataclass(frozen=True)
class TrackIndex:
    """The track index stored at ``path``. It must always be opened with the same deduplication settings."""

    spark: SparkSession
    path: str
    threshold: float = SIMILARITY_THRESHOLD
    max_block_size: int = MAX_BLOCK_SIZE

    @property
    def _store(self) -> BatchStore:
        tables = {
            "keys": TableSpec(_KEYS_SCHEMA, _latest_per_item, hash_bucketer("family")),
            "dumps": TableSpec("dump_name string"),
            "batches": TableSpec(_BATCHES_SCHEMA),
        }
        return BatchStore(self.spark, self.path, tables)

    def start(self, tracks: DataFrame) -> None:
        """Initialise the index with ``item_id, track_key`` rows and their clusters; a no-op if already initialised."""
        if self._store.next_batch() == 0:
            keys = self._clustered(tracks).withColumn(
                "first_dump", lit(None).cast("string")
            )
            self._commit(
                keys.withColumns(
                    {"first_canonical_id": col("canonical_id"), "differs": lit(True)}
                )
            )

    def take_in(self, dumps: DataFrame, listens: DataFrame) -> None:
        """Ingest the new track keys from the ``listens`` of the given ``dumps`` in one atomic commit.

        New ids continue from the current maximum, ordered by the first dump containing the key and then by key.
        """
        store = self._store
        next_id = self.batches().agg(F.max("next_id")).first()[0]
        incoming_keys = listens.groupBy(track_key()).agg(
            F.min("dump_name").alias("first_dump")
        )
        normalized = with_normalized_names(
            repartition_for_fan_out(incoming_keys)
        ).withColumn("block_key", blocking_key("norm"))
        incoming_keys = checkpoint(
            normalized.select("track_key", "first_dump", blocking_hash())
        )
        stored_keys = store.segments("keys", store.buckets_of("keys", incoming_keys))
        unmatched_keys = incoming_keys.join(stored_keys, "track_key", "left_anti")
        new_keys = with_row_number(
            unmatched_keys, "item_id", ["first_dump", "track_key"], next_id
        )

        affected_keys = _latest_per_item(
            join_skewed_aggregate(
                stored_keys, new_keys.select("family").distinct(), "family", "left_semi"
            )
        )
        candidates = affected_keys.withColumnRenamed("canonical_id", "was").unionByName(
            new_keys, allowMissingColumns=True
        )
        reclustered = self._clustered(
            candidates.select(
                "item_id", "track_key", "first_dump", "first_canonical_id", "was"
            )
        )
        canonical_id_changed = ~col("was").eqNullSafe(col("canonical_id"))
        self._commit(
            reclustered.withColumn("differs", canonical_id_changed),
            next_id,
            dumps=dumps,
        )

    def _clustered(self, tracks: DataFrame) -> DataFrame:
        return checkpoint(
            TrackDedup(tracks, self.threshold, self.max_block_size).memberships()
        )

    def _commit(
        self,
        clustered_keys: DataFrame,
        next_id: int | None = None,
        **extra_tables: DataFrame,
    ) -> None:
        batch = self._store.next_batch()
        batch_stats = clustered_keys.agg(
            lit(batch).alias("batch"),
            greatest(F.max("item_id") + 1, lit(next_id)).alias("next_id"),
            count("*").alias("n_redone"),
            count_if("differs").alias("n_written"),
        )
        changed_keys = clustered_keys.filter("differs").withColumn("batch", lit(batch))
        self._store.commit(
            batch,
            keys=changed_keys,
            batches=batch_stats.fillna({"next_id": 0}),
            **extra_tables,
        )

    def dumps(self) -> DataFrame:
        """Return the names of the ingested dumps."""
        return self._store.read("dumps")

    def batches(self) -> DataFrame:
        """Return the number of keys reclustered and the number written in each batch."""
        return self._store.read("batches")

    def keys(self) -> DataFrame:
        """Return each key with its canonical (oldest) key; ``changed`` flags initial keys with a new canonical id."""
        changed = coalesce(
            col("canonical_id") != col("first_canonical_id"), lit(False)
        ).alias("changed")
        columns = [
            "item_id",
            "track_key",
            "first_dump",
            "canonical_id",
            "canonical_key",
        ]
        return self._store.read("keys").select(*columns, changed)

    def redirects(self) -> DataFrame:
        """Return the current redirect map, equivalent to the result of a full deduplication."""
        return (
            self.keys()
            .filter(col("item_id") != col("canonical_id"))
            .drop("first_dump", "changed")
        )

    def report(self) -> DataFrame:
        """Return one row counting keys added since initialisation, added keys merged, and initial keys changed."""
        is_added = col("first_dump").isNotNull()
        return self.keys().agg(
            count_if(is_added).alias("n_keys_added"),
            count_if(is_added & (col("item_id") != col("canonical_id"))).alias(
                "n_keys_merged"
            ),
            count_if("changed").alias("n_old_keys_changed"),
        )
