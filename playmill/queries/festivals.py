"""Queries for the festival assistant: scraping, the vector index, search and chat history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmill.jobs import festivals as jobs
from playmill.plans import chat, festival_index, festivals
from playmill.scratch import new_scratch_path
from playmill.sources.tables import read_table, table_path


def _load_latest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return festival_index.latest_writes(
        festival_index.filter_valid_embeddings(
            read_table(spark, data_dir, "festival_vectors")
        )
    )


def scrape_festivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fetched listing pages into festivals with dates, location, ticket link and line-up."""
    output_dir = new_scratch_path(spark, "festivals")
    jobs.export_festivals(spark, table_path(data_dir, "festival_pages"), output_dir)
    return jobs.read_festivals(spark, output_dir)


def festival_headliners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists in each line-up by listener count."""
    parsed_festivals = festivals.parse_festivals(
        read_table(spark, data_dir, "festival_pages")
    )
    return festivals.get_headliners(
        parsed_festivals, read_table(spark, data_dir, "listens")
    )


def festival_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index document (id, text and metadata) for each scraped festival."""
    return festivals.build_index_documents(scrape_festivals(spark, data_dir))


def embed_festival_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 512-dimensional, unit-length embedding for each scraped line-up, with its id and metadata."""
    return festival_index.embed_documents(festival_index_documents(spark, data_dir))


def search_scraped_festivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five scraped festivals nearest to each question's text, without an external embedding service."""
    questions = festival_index.embed_questions(
        read_table(spark, data_dir, "festival_questions")
    )
    return festival_index.search(questions, embed_festival_lineups(spark, data_dir))


def festival_vector_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all vector writes into a stored index and return the latest valid write for each id."""
    index = festival_index.FestivalIndex(spark, new_scratch_path(spark, "index"))
    index.upsert(read_table(spark, data_dir, "festival_vectors"))
    vectors_with_counts = index.vectors().join(index.write_counts(), "vector_id")
    return vectors_with_counts.select(
        "vector_id", "write_seq", "n_writes", "embedding", "metadata"
    )


def festival_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five indexed festivals nearest to each question."""
    return festival_index.search(
        read_table(spark, data_dir, "festival_questions"),
        _load_latest_vectors(spark, data_dir),
    )


def approx_festival_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top five festivals per question, probing only the nearest cells of a stored index."""
    index = festival_index.FestivalIndex(spark, new_scratch_path(spark, "index"))
    index.upsert(read_table(spark, data_dir, "festival_vectors"))
    index.file_in_cells()
    return index.nearest(read_table(spark, data_dir, "festival_questions"))


def festival_low_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag questions whose top score is low and whose artist is in none of the retrieved line-ups."""
    questions = read_table(spark, data_dir, "festival_questions")
    return festival_index.flag_low_relevance(
        questions, festival_search(spark, data_dir)
    )


def chat_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered messages of each chat session."""
    return chat.build_session_histories(read_table(spark, data_dir, "conversations"))
