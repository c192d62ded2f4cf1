"""Tests that the incremental track index matches a full deduplication of all keys. The titles are synthetic."""

import pytest
from playmill.plans.dedup import TRACK_INDEX_SCHEMA, TrackDedup
from playmill.plans.track_index import TrackIndex
from tests.comparison import assert_rows_equal

# The two Maren titles only match transitively, once a third is added. The two similar Oriel titles start out merged.
EXISTING_TRACK_KEYS = [
    (3, "Maren - lighthouse keeper waltz"),
    (5, "Maren - lighthouse kiepor woltz"),
    (8, "Oriel - riverstone morning"),
    (9, "Oriel - riverstone mornings"),
    (11, "Oriel - ???"),
    *((20 + i, f"Bystander{i} - quiet song") for i in range(30)),
]
DUMPS = {
    "1": [
        ("Maren", "lighthouse keepor waltz"),
        ("Oriel", "riverstone morning"),
        (None, ""),
    ],
    "2": [
        ("Oriel", "riverstone evening"),
        ("Oriel", "!!!"),
        ("Maren", "lighthouse keepor waltz"),
    ],
    "3": [("Oriel", "riverstone at noon"), ("MAREN", "Lighthouse Kiepor Woltz (live)")],
}


@pytest.mark.parametrize(
    "batches", [["32", "1"], pytest.param(["1", "2", "3"], marks=pytest.mark.slow)]
)
def test_incremental_clusters_match_full_dedup_in_any_batch_order(
    spark, tmp_path, batches
):
    index = TrackIndex(spark, str(tmp_path), max_block_size=3)
    index.start(spark.createDataFrame(EXISTING_TRACK_KEYS, TRACK_INDEX_SCHEMA))
    for batch in batches:
        rows = [
            (dump_name, *listen) for dump_name in batch for listen in DUMPS[dump_name]
        ]
        listens_df = spark.createDataFrame(
            rows, "dump_name string, artist_name string, track_name string"
        ).coalesce(1)
        index.take_in(listens_df.select("dump_name").distinct(), listens_df)

    keys_df = index.keys()
    assert_rows_equal(
        index.redirects(),
        TrackDedup(
            keys_df.select("item_id", "track_key"), max_block_size=3
        ).redirects(),
    )
    rows = sorted(keys_df.collect())
    assert [row[:2] for row in rows[:35]] == EXISTING_TRACK_KEYS and [
        row.item_id for row in rows[35:]
    ] == list(range(50, 56))
    # Two clusters merged, and another split when its block exceeded max_block_size.
    assert [(row.item_id, row.canonical_id) for row in rows if row.changed] == [
        (5, 3),
        (9, 9),
    ]
    assert all(
        batch.n_redone < 12 for batch in index.batches().collect() if batch.batch
    )
