"""Text embeddings by signed feature hashing (Weinberger et al., 2009).

They need no external service and no fitted state, so line-ups and questions can be embedded at different times
and still be compared. Similarity is lexical, not semantic: texts are close if they share names.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    split,
    transform,
    zip_with,
)

from playmill.functions.text import normalize_text, char_ngrams

# Hash each word into several buckets so that a single collision cannot cause a false match.
_HASHES_PER_WORD = 4


def with_embedding(df: DataFrame, text_col: str, dimensions: int) -> DataFrame:
    """Add a unit-length ``embedding`` of the full text in ``text_col``, without a shuffle.

    Case, accents and punctuation are ignored. Features include each word and its character 4-grams, which
    keeps a misspelt name close to the correct one. All texts with no words get the same embedding.
    """

    def tokenize_word(word: Column) -> Column:
        salted_words = array(
            *(concat(lit(f"{salt}:"), word) for salt in range(_HASHES_PER_WORD))
        )
        return concat(salted_words, char_ngrams(concat(lit(" "), word, lit(" ")), 4))

    words = array_distinct(split(normalize_text(coalesce(text_col, lit(""))), " "))
    tokenized = df.withColumn("_tokens", flatten(transform(words, tokenize_word)))
    # For signed hashing, count tokens in twice as many buckets and subtract the second half from the first.
    counted = HashingTF(
        inputCol="_tokens", outputCol="_counts", numFeatures=2 * dimensions
    ).transform(tokenized)
    halves = (
        F.slice(vector_to_array(col("_counts")), start, dimensions)
        for start in (1, dimensions + 1)
    )
    signed = counted.withColumn(
        "_signed", array_to_vector(zip_with(*halves, lambda pos, neg: pos - neg))
    )
    normalized = Normalizer(inputCol="_signed", outputCol="_unit").transform(signed)
    return normalized.select(
        *df.drop("embedding").columns,
        vector_to_array(col("_unit"), "float32").alias("embedding"),
    )
