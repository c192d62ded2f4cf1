"""Test request validation and the catalogue endpoints."""

import pytest

from playmill.plans import catalog
from playmill.plans.dedup import TRACK_INDEX_SCHEMA
from tests.builders import REQUESTS_SCHEMA, make_requests
from tests.comparison import assert_rows_equal

TRACK_KEYS = [
    "Zoe  - \tTide ",
    "zoe - tide (live)",
    "100% Ebb",
    "100 percent ebb",
    "Solo - Tide",
]


def create_requests_df(spark, endpoint, *request_params):
    return spark.createDataFrame(
        make_requests(*({"endpoint": endpoint, **params} for params in request_params)),
        REQUESTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def tracks(spark):
    return spark.createDataFrame(list(enumerate(TRACK_KEYS)), TRACK_INDEX_SCHEMA)


@pytest.fixture(scope="module")
def redirects(spark):
    rows = [
        (TRACK_KEYS[1], TRACK_KEYS[0]),
        (TRACK_KEYS[3], TRACK_KEYS[2]),
        ("gone", "without an id"),
    ]
    return spark.createDataFrame(rows, "track_key string, canonical_key string")


def test_catalog_lists_redirect_targets_that_have_an_id(redirects, tracks):
    expected = [
        (2, 0, TRACK_KEYS[2], "Unknown", "100% Ebb"),
        (0, 1, TRACK_KEYS[0], "Zoe", "Tide"),
    ]
    assert_rows_equal(catalog.build_catalog(redirects, tracks), expected)
    full_catalog_df = catalog.build_catalog(redirects, tracks, include_singletons=True)
    assert_rows_equal(
        full_catalog_df.select("catalog_pos", "item_id"), [(0, 2), (1, 4), (2, 0)]
    )


def test_pages_beyond_the_end_are_empty(spark, redirects, tracks):
    requests_df = create_requests_df(
        spark,
        "catalog_page",
        {},
        {"page_no": 1, "max_rows": 1},
        {"page_no": 2**31 - 1},
        {"page_no": -1},
    )
    expected = [(0, 0, 48, 2, [2, 0]), (1, 1, 1, 2, [0]), (2, 2**31 - 1, 48, 2, [])]
    assert_rows_equal(
        catalog.get_catalog_pages(
            requests_df, catalog.build_catalog(redirects, tracks)
        ),
        expected,
    )


def test_catalog_search_treats_wildcards_as_literals(spark, redirects, tracks):
    requests_df = create_requests_df(
        spark,
        "catalog_search",
        *({"search_text": text} for text in ("%", "%", "T_DE", "TIDE", ""))
    )
    result_df = catalog.search_catalog(
        requests_df, catalog.build_catalog(redirects, tracks)
    )
    assert_rows_equal(
        result_df.select("request_id", "rank", "item_id"),
        [(0, 1, 2), (1, 1, 2), (3, 1, 0)],
    )


def test_track_search_deduplicates_variants_and_does_not_cap_max_rows(spark, tracks):
    requests_df = create_requests_df(
        spark,
        "track_search",
        *({"search_text": "tide", "max_rows": limit} for limit in (2**31 - 1, 1, 0))
    )
    result_df = catalog.search_tracks(requests_df, tracks).drop("track_key")
    assert_rows_equal(
        result_df, [(0, 1, 0, "zoetide"), (0, 2, 4, "solotide"), (1, 1, 0, "zoetide")]
    )
