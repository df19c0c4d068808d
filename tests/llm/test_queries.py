"""Tests for the built-in corpus jobs and the corpus pipeline."""

import random
import zlib

import pytest

import corpus_pipeline
from boxsift.llm import queries, queries_sql
from boxsift.llm.tables import load_documents
from boxsift.sources.scratch import write_and_reload
from boxsift.sources.tables import table_path
from tests.llm.corpus import (
    are_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact_copies", "near_duplicate_groups"],
)
def test_jobs_match_reference_sql(spark, data_dir, job, statement):
    create_view_sql = (
        f"CREATE VIEW documents AS FROM '{table_path(data_dir, 'documents')}';"
    )
    assert_same_rows(
        job(spark, data_dir), run_sql(data_dir, create_view_sql + statement)
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, data_dir)
    rows = (
        predictions_df.join(load_documents(spark, data_dir), "doc_id")
        .drop("text")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in held_out
    ) >= 0.98 * len(held_out)


def test_sharding_preserves_document_text(spark, small_dir):
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in load_documents(spark, small_dir).collect()
    }
    assert_same_rows(
        queries.shuffled_shards(spark, small_dir).select(
            "doc_id", "size", "text_crc32"
        ),
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()],
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.unigram_token_counts,
        queries.packed_pieces,
        queries.personal_data,
        queries.curriculum_mix,
    ],
)
def test_jobs_cover_every_document(spark, small_dir, job):
    assert (
        len({row.doc_id for row in job(spark, small_dir).collect()})
        == load_documents(spark, small_dir).count()
    )


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (i, generate_text(rng, 120, lang), lang, "web" if i % 2 else None)
        for i, lang in enumerate(["aa", "bb"] * 30)
    ]
    edge_case_rows = [
        (100, None),
        (101, "12 34"),
        (102, "Καλημέρα σας, τι κάνετε;"),
        (103, clean_rows[0][1].upper()),
        clean_rows[2],
    ]
    edge_case_rows += [
        (104, apply_random_edits(rng, clean_rows[1][1], 1)),
        (105, generate_text(rng, 40_000)),
    ]
    docs, stage_ids = (
        with_conflicting_columns(documents(spark, clean_rows + edge_case_rows)),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert are_conflicting_columns_preserved(docs)
        docs = write_and_reload(stage(spark, docs, ""), str(tmp_path / name))
        stage_ids.append(
            sorted(
                row.doc_id
                for row in (
                    docs.where("start = 0") if name == "packing" else docs
                ).collect()
            )
        )
    assert stage_ids[0] == sorted([*range(60), 2, 103, 104, 105])
    assert stage_ids[1] == [*range(1, 60), 103, 104, 105]
    assert stage_ids[2] == [*range(1, 60), 103, 105]
    assert (
        set(stage_ids[3]) <= set(stage_ids[2])
        and stage_ids[3].count(1) == 3
        and stage_ids[4] == stage_ids[3]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
