"""End-to-end tests for the corpus pipeline. The low-quality documents, duplicates and benchmark are synthetic."""

from pyspark.sql.functions import length, lit

import corpus_pipeline
from playmill.llm import byte_bpe, queries
from playmill.llm.frames import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
    generate_text,
    read_document_texts,
)
from tests.llm.test_near_dedup import expected_duplicate_classes

QUESTION = generate_text("question", 12)


def write_tables(spark, folder, rows, labels):
    """Write the documents, labels and benchmark tables to ``folder`` and return the documents DataFrame."""
    null_string = lit(None).cast("string")
    docs = make_documents_df(spark, rows).withColumns(
        {"lang": null_string, "source": null_string}
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    low_quality_ids = range(100, 130)
    rows = [
        (doc_id, f"{generate_text(doc_id, 80)}\nAccept all cookies")
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 80).replace(" ", "$$ "))
        for doc_id in low_quality_ids
    ]
    (
        duplicate_id,
        rewrapped_id,
        contaminated_id,
        original_id,
        extended_id,
        nearly_empty_id,
    ) = range(200, 206)
    words = generate_text(2, 80).split()
    rows += [
        (duplicate_id, rows[1][1]),
        (rewrapped_id, f"{' '.join(words[:40])}\n{' '.join(words[40:])}"),
    ]
    rows += [
        (original_id, generate_text("original", 400)),
        (
            extended_id,
            f"{generate_text('original', 400)}\n{generate_text('added', 60)}",
        ),
    ]
    rows += [(nearly_empty_id, f"{generate_text('own', 48)}\nAccept all cookies")]
    rows += [
        (contaminated_id, f"{generate_text('quoting', 70)} {QUESTION}"),
        *EDGE_CASE_ROWS,
    ]
    docs = write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id not in low_quality_ids)) for doc_id, _ in rows[:70]],
    )

    input_dtypes = docs.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        output_rows = collect_and_check_passthrough(docs)
        removed_by_stage[name] = remaining_ids - {row.doc_id for row in output_rows}
        remaining_ids -= removed_by_stage[name]

    too_short_ids = {
        doc_id for doc_id, text in EDGE_CASE_ROWS if len((text or "").split()) < 50
    } - {None}
    short_after_dedup_ids = {duplicate_id, extended_id, nearly_empty_id}
    assert list(removed_by_stage.values()) == [
        {*low_quality_ids, *too_short_ids},
        short_after_dedup_ids,
        {rewrapped_id},
        {contaminated_id},
        set(),
    ]
    assert len(output_rows) == len(remaining_ids) and all(
        row.round_trips and row.n_tokens == len(row.ids) > 0 for row in output_rows
    )
    lengths = {row.doc_id: row.n_chars for row in output_rows}
    assert (lengths[0], lengths[1]) == (len(rows[0][1]), len(generate_text(1, 80)))


def test_downstream_stages_handle_unfiltered_input(spark, tmp_path):
    docs = write_tables(
        spark, tmp_path, [(None, None), (1, ""), (2, "---"), (2, "---")], []
    ).drop("n_chars")
    stage_outputs = [
        stage(spark, docs, str(tmp_path)).select("doc_id")
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    for actual_df, expected_ids in zip(
        stage_outputs,
        ([None, 1, 2, 2], [None, 2], [None, 1, 2, 2], [None, 1, 2, 2]),
        strict=True,
    ):
        assert_rows_equal(actual_df, [(doc_id,) for doc_id in expected_ids])


def test_full_pipeline_removes_short_documents_and_near_duplicates(spark, small_tables):
    vocabulary = byte_bpe.Vocabulary.read(
        queries.get_tokenizer_path(queries.BYTE_RANKS_FILE)
    )
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    output_rows = corpus_pipeline.run(spark, small_tables).collect()
    input_rows = read_document_texts(small_tables)
    texts = {
        row.doc_id: b"".join(map(tokens_by_rank.get, row.ids)) for row in output_rows
    }
    assert (
        len(texts) > 2 / 3 * len(input_rows)
        and min(len(text.split()) for text in texts.values()) >= 50
    )
    assert len(
        {
            class_id
            for doc_id, class_id, *_ in expected_duplicate_classes(input_rows)
            if doc_id in texts
        }
    ) == len(texts)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
