"""Test the cell-partitioned festival index after upserts and against exact search, using random vectors."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from playmill.functions.vectors import from_matrix, unit_rows
from playmill.operators import cell_index
from playmill.operators.quantizer import ProductQuantizer
from playmill.plans import festival_index
from playmill.plans.festival_index import EMBEDDING_DIM, WRITES_SCHEMA, FestivalIndex

RNG = np.random.default_rng(1)
TOPIC_CENTROIDS = RNG.normal(size=(12, EMBEDDING_DIM))


def sample_topic_vectors(n):
    return (
        TOPIC_CENTROIDS[np.arange(n) % len(TOPIC_CENTROIDS)]
        + RNG.normal(size=(n, EMBEDDING_DIM))
    ).astype(np.float32)


def create_writes_df(spark, ids, write_seq, vectors):
    vectors_df = spark.createDataFrame(
        pa.table(
            {"vector_id": [f"{n:03d}" for n in ids], "embedding": from_matrix(vectors)}
        )
    )
    empty_df = spark.createDataFrame([], WRITES_SCHEMA).limit(0)
    return empty_df.unionByName(
        vectors_df.withColumn("write_seq", lit(write_seq)), allowMissingColumns=True
    ).coalesce(2)


def create_questions_df(spark, vectors):
    return spark.createDataFrame(
        pa.table(
            {"question_id": range(len(vectors)), "embedding": from_matrix(vectors)}
        )
    )


@pytest.fixture(scope="module")
def changed(spark, tmp_path_factory):
    """Return an index that received upserts after cell partitioning, plus its initial and current vectors."""
    index = FestivalIndex(spark, str(tmp_path_factory.mktemp("index")))
    initial_vectors = sample_topic_vectors(200)
    index.upsert(create_writes_df(spark, range(200), 10, initial_vectors))
    index.file_in_cells(training_vectors=150)

    # Some updated vectors move to another topic; others are only slightly perturbed.
    current_vectors = np.vstack(
        [
            sample_topic_vectors(41)[1:],
            initial_vectors[40:60] + np.float32(0.01),
            initial_vectors[60:],
            sample_topic_vectors(60),
        ]
    )
    upserted_ids = [*range(60), *range(200, 260)]
    updates_df = create_writes_df(
        spark, upserted_ids, 20, current_vectors[upserted_ids]
    )
    index.upsert(updates_df)
    index.upsert(
        updates_df.union(
            create_writes_df(spark, range(30, 90), 5, sample_topic_vectors(60))
        )
    )
    return index, initial_vectors, current_vectors


def test_search_after_upserts_returns_current_vectors_without_refitting(
    spark, changed, monkeypatch
):
    index, initial_vectors, current_vectors = changed
    monkeypatch.delattr(ProductQuantizer, "fit")
    query_vectors = np.vstack(
        [initial_vectors[:60], current_vectors[::4], sample_topic_vectors(50)]
    )
    scores = (
        unit_rows(query_vectors.astype(float))
        @ unit_rows(current_vectors.astype(float)).T
    )
    results_df = index.nearest(create_questions_df(spark, query_vectors), visits=6)
    rows = results_df.collect()
    assert (
        len({(row.question_id, row.vector_id) for row in rows})
        == len(rows)
        == 5 * len(query_vectors)
    )
    assert all(
        row.score
        == pytest.approx(scores[row.question_id, int(row.vector_id)], abs=1e-6)
        for row in rows
    )
    recall = np.mean(
        [row.score >= np.sort(scores[row.question_id])[-5] - 1e-5 for row in rows]
    )
    assert recall >= 0.9
    exact_df = festival_index.search(
        create_questions_df(spark, query_vectors), index.vectors()
    )
    assert festival_index.compute_recall(results_df, exact_df).first() == (
        len(query_vectors),
        pytest.approx(recall),
    )


def test_rescoring_does_not_replicate_vectors_per_candidate_pair(
    spark, changed, monkeypatch
):
    index, _, current_vectors = changed
    row_counts = []
    original_task_per_block = cell_index.task_per_block

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_task_per_block(df, *args)

    monkeypatch.setattr(cell_index, "task_per_block", record_row_count)
    monkeypatch.setattr(cell_index, "_RESCORED_VALUES", 150 * EMBEDDING_DIM)
    rows = sorted(
        index.nearest(create_questions_df(spark, current_vectors), visits=100).collect()
    )
    scores = (
        unit_rows(current_vectors.astype(float))
        @ unit_rows(current_vectors.astype(float)).T
    )
    assert len(row_counts) == 2 and max(row_counts) <= 2 * len(current_vectors)
    assert [int(row.vector_id) for row in rows[::5]] == list(
        range(len(current_vectors))
    )
    assert all(
        row.score
        == pytest.approx(scores[row.question_id, int(row.vector_id)], abs=1e-6)
        for row in rows
    )


def test_search_probes_additional_cells_to_fill_top_k(spark, changed):
    index, _, current_vectors = changed
    assert index.nearest(
        create_questions_df(spark, current_vectors[:1]), k=300, visits=5
    ).count() == len(current_vectors)


def test_search_reads_only_probed_cell(spark, changed, tmp_path):
    index, _, current_vectors = changed
    entries_df = spark.read.parquet(
        *map(str, Path(index.path).glob("*/cells_*/bucket=*"))
    )
    probed_cell_glob = (
        f"cells_*/bucket={entries_df.filter(col('item_id') == '100').first().cell}/*"
    )
    for source in filter(Path.is_file, Path(index.path).rglob("[!.]*")):
        destination = tmp_path / source.relative_to(index.path)
        is_needed = (
            source.suffix != ".parquet"
            or source.match("quantizer/*/*")
            or source.match(probed_cell_glob)
        )
        destination.parent.mkdir(parents=True, exist_ok=True)
        destination.write_bytes(source.read_bytes() if is_needed else b"unreadable")
    results_df = FestivalIndex(spark, str(tmp_path)).nearest(
        create_questions_df(spark, current_vectors[100:101]), k=1, visits=1
    )
    assert results_df.collect() == [(0, 1, "100", pytest.approx(1))]


def test_metadata_lookup_returns_latest_version_and_prunes_buckets(spark, tmp_path):
    index = FestivalIndex(spark, str(tmp_path))
    for ids, write_seq, name in [
        (range(200), 10, "first"),
        ([7], 20, "current"),
        ([7], 15, "late"),
    ]:
        metadata = expr(
            f"named_struct('nom', '{name}', 'dates', 'd', 'lieu', 'l', 'billetterie', 'b', 'text', 't')"
        )
        index.upsert(
            create_writes_df(
                spark, ids, write_seq, sample_topic_vectors(len(ids))
            ).withColumn("metadata", metadata)
        )
    (target_bucket,) = (
        folder.name for folder in tmp_path.glob("batch-*1/vectors/bucket=*")
    )
    for file in tmp_path.glob("*/vectors/*/*.parquet"):
        if file.parent.name != target_bucket:
            file.write_bytes(b"unreadable")
    results_df = spark.range(2).selectExpr(
        "id question_id", "1 rank", "'007' vector_id", "0.5D score"
    )
    assert sorted(index.described(results_df).collect()) == [
        (n, 1, "007", 0.5, "current", *"dlbt") for n in range(2)
    ]
    assert index.described(results_df.limit(0)).collect() == []


def test_empty_index_stays_unpartitioned_and_returns_no_results(spark, tmp_path):
    index = FestivalIndex(spark, str(tmp_path))
    index.file_in_cells()
    assert (
        index.nearest(create_questions_df(spark, sample_topic_vectors(2))).collect()
        == []
    )
