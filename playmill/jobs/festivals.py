"""Jobs for parsing fetched festival listings and for building and searching the festival vector index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_if,
    lit,
    localtimestamp,
    size,
    zeroifnull,
)

from playmill.operators.quantizer import TRAINING_VECTORS
from playmill.operators.ranking import sample_rows
from playmill.operators.totals import count_table_rows
from playmill.plans import festival_index
from playmill.plans.festival_index import FestivalIndex
from playmill.plans.festivals import (
    FESTIVAL_SCHEMA,
    TICKET_SITES,
    build_index_documents,
    parse_festivals,
)
from playmill.scratch import checkpoint
from playmill.sources.tables import (
    read_parquet,
    read_json_lines,
    write_json_lines,
    write_table,
)


def export_festivals(
    spark: SparkSession,
    pages: str,
    output: str,
    ticket_sites: Sequence[str] = TICKET_SITES,
) -> DataFrame:
    """Parse fetched pages into the ``festivals`` JSON dataset."""
    written = write_json_lines(
        parse_festivals(read_parquet(spark, pages), ticket_sites), output, "festivals"
    )
    return written.agg(
        count("*").alias("n_festivals"),
        count_if(size("artistes") > 0).alias("n_with_lineup"),
    )


def read_festivals(spark: SparkSession, directory: str) -> DataFrame:
    """Read the records written by :func:`export_festivals`."""
    return read_json_lines(spark, f"{directory}/festivals", FESTIVAL_SCHEMA)


def index_festivals(spark: SparkSession, festivals: str, index: str) -> DataFrame:
    """Embed the line-ups of exported festivals and upsert them into the index, superseding earlier writes."""
    vector_index = FestivalIndex(spark, index)
    embedded = festival_index.embed_documents(
        build_index_documents(read_festivals(spark, festivals))
    )
    write_metadata = {
        "write_seq": zeroifnull(vector_index.vectors().agg(F.max("write_seq")).scalar())
        + 1,
        "written_at": convert_timezone(None, lit("UTC"), localtimestamp()),
    }
    vector_index.upsert(checkpoint(embedded.withColumns(write_metadata)))
    return vector_index.report()


def upsert_vectors(spark: SparkSession, writes: str, index: str) -> DataFrame:
    """Upsert a table of vector writes into the index, and count accepted and rejected writes."""
    vector_index = FestivalIndex(spark, index)
    vector_index.upsert(read_parquet(spark, writes, festival_index.WRITES_SCHEMA))
    return vector_index.report()


def build_ivf_index(
    spark: SparkSession, index: str, training_vectors: int = TRAINING_VECTORS
) -> DataFrame:
    """Partition the index into IVF cells for approximate search. Later upserts keep the cells up to date."""
    vector_index = FestivalIndex(spark, index)
    vector_index.file_in_cells(training_vectors)
    return count_table_rows(n_vectors=vector_index.vectors())


def measure_recall(
    spark: SparkSession,
    questions: str,
    index: str,
    visits: int | None = None,
    n_questions: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Measure approximate search recall on sampled questions, to tune ``visits`` or decide when to rebuild the index."""
    queries = checkpoint(
        sample_rows(
            festival_index.filter_valid_embeddings(read_parquet(spark, questions)),
            n_questions,
            "question_id",
            seed,
        )
    )
    vector_index = FestivalIndex(spark, index)
    return festival_index.compute_recall(
        vector_index.nearest(queries, visits=visits),
        festival_index.search(queries, vector_index.vectors()),
    )


def search_festivals(
    spark: SparkSession,
    questions: str,
    index: str,
    output: str,
    k: int = festival_index.DEFAULT_TOP_K,
    approximate: bool = False,
    visits: int | None = None,
    embed: bool = False,
) -> DataFrame:
    """Write the ``k`` nearest festivals for each question to the ``answers`` table.

    Set ``embed`` for an index populated by ``index_festivals``; otherwise the questions must include embeddings.
    An ``approximate`` search probes only ``visits`` of the IVF cells created by ``build_ivf_index``.
    """
    queries = read_parquet(spark, questions)
    embedded = festival_index.embed_questions(queries) if embed else queries
    vector_index = FestivalIndex(spark, index)
    if approximate:
        results = vector_index.described(vector_index.nearest(embedded, k, visits))
    else:
        results = festival_index.search(embedded, vector_index.vectors(), k)
    return count_table_rows(
        n_questions=queries,
        n_answered=write_table(results, output, "answers").filter(col("rank") == 1),
    )
