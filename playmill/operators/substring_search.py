"""Multi-pattern substring search using an equi-join on character n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    explode,
    left,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from playmill.functions.text import char_ngrams
from playmill.operators.partitioning import (
    repartition_for_fan_out,
    join_skewed_aggregate,
)
from playmill.operators.ranking import top_k_per_group
from playmill.scratch import checkpoint

_NGRAM_LENGTHS = (8, 4, 3, 2, 1)
INITIAL_SEARCH_LIMIT = 250


def find_first_matches(
    texts: DataFrame, patterns: DataFrame, initial_limit: int = INITIAL_SEARCH_LIMIT
) -> DataFrame:
    """Return ``needle, rank, position`` for the first texts that contain each pattern as a literal substring.

    ``texts`` has a ``text``, its unique ``position`` and a ``group``; only the first match per group is kept.
    ``patterns`` has a non-empty ``needle`` and a match ``limit``; duplicate patterns use the largest limit.

    A matching text contains all of the pattern's n-grams, so each pattern is only checked against the posting
    list of its rarest n-gram. Common patterns reach their limit within the first ``initial_limit`` postings;
    the remaining patterns are then checked against the full posting list.
    """
    longest_ngrams = coalesce(
        *(
            when(F.length("needle") >= n, char_ngrams("needle", n))
            for n in _NGRAM_LENGTHS
        )
    )
    limits = patterns.groupBy("needle").agg(F.max("limit").alias("limit"))
    pattern_ngrams = checkpoint(
        limits.withColumn("gram", explode(longest_ngrams)).withColumn(
            "gram", xxhash64("gram")
        )
    )
    postings = checkpoint(
        _build_ngram_postings(texts, pattern_ngrams.select("gram").distinct())
    )
    rarest_ngrams = checkpoint(
        join_skewed_aggregate(
            pattern_ngrams, postings.groupBy("gram").count(), "gram", "left"
        )
        .groupBy("needle", "limit")
        .agg(
            min_by("gram", zeroifnull("count")).alias("gram"),
            F.min(zeroifnull("count")).alias("n_holders"),
        )
    )

    initial_matches = checkpoint(
        _verify_matches(
            rarest_ngrams,
            top_k_per_group(postings, initial_limit, ["gram"], ["position"]),
            texts,
        )
    )
    remaining_patterns = (
        rarest_ngrams.filter(col("n_holders") > initial_limit)
        .join(initial_matches.groupBy("needle").count(), "needle", "left")
        .filter(zeroifnull("count") < col("limit"))
    )
    matches = initial_matches.union(
        _verify_matches(remaining_patterns, postings, texts)
    ).distinct()
    ranked = top_k_per_group(
        matches,
        rarest_ngrams.agg(F.max("limit")).first()[0] or 1,
        ["needle"],
        ["position"],
    )
    return ranked.filter(col("rank") <= col("limit")).select(
        "needle", "rank", "position"
    )


def _build_ngram_postings(texts: DataFrame, ngram_hashes: DataFrame) -> DataFrame:
    """Return the distinct ``gram, position`` pairs for the given n-gram hashes."""
    length = explode(lit(list(_NGRAM_LENGTHS)))
    text_ngrams = (
        repartition_for_fan_out(texts.select("position", "text"))
        .select(
            "position",
            explode(char_ngrams("text", _NGRAM_LENGTHS[0], shortest=1)).alias("piece"),
        )
        .withColumn("length", length)
        .select(xxhash64(left("piece", "length")).alias("gram"), "position")
    )
    return join_skewed_aggregate(
        text_ngrams, ngram_hashes, "gram", "left_semi"
    ).distinct()


def _verify_matches(
    rarest_ngrams: DataFrame, postings: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the first matching ``position`` per pattern and group, among the given postings of its rarest n-gram."""
    candidates = join_skewed_aggregate(
        postings, rarest_ngrams.select("gram").distinct(), "gram", "left_semi"
    )
    return (
        repartition_for_fan_out(candidates.join(texts, "position"))
        .join(rarest_ngrams, "gram")
        .filter(contains("text", "needle"))
        .groupBy("needle", "limit", "group")
        .agg(F.min("position").alias("position"))
        .drop("group")
    )
