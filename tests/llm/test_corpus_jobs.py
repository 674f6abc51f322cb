"""Tests for the built-in corpus jobs and the pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.building import stop_before_write
from tests.comparing import assert_same_result, run_sql
from tests.llm.corpus import (
    make_df,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
    write_tables,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_personal_data import plain_spans
from wickwork.llm import queries
from wickwork.sources.scratch import materialize

SQL_BY_JOB = {
    queries.infilled_documents: queries.INFILLED_DOCUMENTS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.filter_interactions: queries.FILTER_INTERACTIONS_SQL,
}
JOBS = [
    *SQL_BY_JOB,
    queries.personal_data_spans,
    queries.packed_sequences,
    queries.nearest_neighbours,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.quality_grades,
    queries.shuffled_shards,
    queries.source_mix,
    queries.stored_tokens,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def texts(small_data):
    return dict(
        pd.read_parquet(f"{small_data}/documents.parquet")[["doc_id", "text"]].values
    )


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


def with_labels(df, data_dir):
    return df.toArrow().to_pandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    rows = [
        *make_edge_case_rows(),
        (1, "one"),
        (2, "a <M> b\n"),
        (3, "One\r\n\n#two two two TWO"),
        (4, ""),
    ]
    rows.remove(max(rows, key=lambda row: len(row[1] or "")))
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=[
            (*row, ["en", "", None][n % 3], None, None) for n, row in enumerate(rows)
        ],
        labels=[(1, 1, 1), (3, 0, None), (9004, 1, 0), (9007, None, 1), (77, 1, 1)],
        benchmark=[
            (10, "ONE"),
            (9, "one!"),
            (9, "one two"),
            (None, "comes twice"),
            (1, None),
        ],
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["small_data", "odd_tables"])
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_result(job(spark, data_dir), run_sql(SQL_BY_JOB[job], data_dir))


def test_pii_counts_and_digests_match_reference(spark, small_data, texts):
    rows = queries.personal_data_spans(spark, small_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = Counter(pii_type for pii_type, *_ in spans)
        assert row[1:5] == tuple(
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in span_strings
        ] == span_strings


def test_near_duplicates_match_brute_force_on_sample_data(spark, small_data, texts):
    rows = queries.near_duplicate_groups(spark, small_data).collect()
    assert Counter(map(tuple, rows)) == brute_force_near_duplicates(
        list(texts.items()), 2
    )


def test_stored_token_checksums_match_reference_tokenizer(spark, small_data, texts):
    checksums = (
        queries.stored_tokens(spark, small_data).select("doc_id", "ids_crc32").collect()
    )
    assert dict(checksums) == {
        n: zlib.crc32(reference_token_ids(text, 2)) for n, text in texts.items()
    }


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, larger_data):
    scored_pdf = with_labels(queries.toxicity_scores(spark, larger_data), larger_data)
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored_pdf.doc_id
    ]
    positive_rates = scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_quality_model_filters_and_ranks_held_out_documents(spark, larger_data):
    graded_pdf = with_labels(
        queries.quality_grades(spark, larger_data), larger_data
    ).query("held_out")
    retention_rates = graded_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1
    mean_grades = graded_pdf.groupby(
        graded_pdf.quality * (2 - graded_pdf.toxic)
    ).expected_grade.mean()
    assert (np.diff(mean_grades) > 0.2).all()


def test_each_pipeline_stage_applies_its_transformation(spark, tmp_path):
    # The insult and the email address are synthetic.
    rng = random.Random(14)
    rows = [
        (n, random_text(rng, 100) + " grubwit" * 3 * (n % 5 == 0)) for n in range(200)
    ]
    rows += [
        (300, rows[1][1] + " more"),
        (301, "write to someone@example.org"),
        *make_edge_case_rows(),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (n, text, None, ["a", "b", None][(n or 0) % 3], None) for n, text in rows
        ],
        labels=[(n, None, int(n % 5 == 0)) for n in range(150)],
    )
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    stage_outputs = []
    input_cols = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_cols
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    non_toxic, deduplicated, redacted, mixed, packed = stage_outputs

    def count_by_id(records):
        return Counter(row[0] for row in records)

    assert count_by_id(rows) - count_by_id(non_toxic) == Counter(range(0, 200, 5))
    assert count_by_id(non_toxic) - count_by_id(deduplicated) == {300: 1, 9007: 1}
    assert {r[:2] for r in redacted} - {r[:2] for r in deduplicated} == {
        (301, "write to <EMAIL>")
    }
    assert all(row.n_chars == len(row.text) for row in redacted if row.text is not None)
    words_before, words_after = (
        sum(len((r.text or "").split()) for r in output) for output in (redacted, mixed)
    )
    assert (
        set(mixed) <= set(redacted)
        and max(count_by_id(mixed)[n] for n in range(200)) == 2
    )
    assert abs(words_after - 1.5 * words_before) <= 30_100
    assert sum(len(chunk.ids) for chunk in packed) == sum(
        len(reference_token_ids(r.text, 0)) for r in mixed
    )


def test_pipeline_output_is_densely_packed_and_quality_filtered(spark, larger_data):
    packed_pdf = (
        corpus_pipeline.run(spark, larger_data).drop("ids").toArrow().to_pandas()
    )
    assert not packed_pdf.duplicated(["doc_id", "epoch", "piece"]).any()
    sequences = packed_pdf.groupby("sequence_id")
    assert set(packed_pdf.epoch) == {0, 1} and sequences.epoch.nunique().max() == 1
    assert sequences.length.sum().max() == 2048 and sequences.length.sum().mean() > 2030

    labels_pdf = pd.read_parquet(f"{larger_data}/labels.parquet").query("toxic == 0")
    held_out_pdf = labels_pdf[
        [zlib.crc32(b"%d" % n) % 5 == 0 for n in labels_pdf.doc_id]
    ]
    retention_rates = (
        held_out_pdf.doc_id.isin(packed_pdf.doc_id).groupby(held_out_pdf.quality).mean()
    )
    assert retention_rates[0] <= 0.1 and retention_rates[1] >= 0.75


def test_redact_preserves_columns(spark):
    docs = make_df(spark, make_edge_case_rows())
    assert corpus_pipeline.redact(spark, docs, "unused").columns == docs.columns


def test_pipeline_resumes_after_failure_and_reruns_on_changed_input(
    spark, tmp_path, monkeypatch
):
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def run_pipeline(input_name, doc_ids, labels=()):
        documents = [(n, None, None, None, None) for n in doc_ids]
        data_dir = write_tables(
            spark, tmp_path / input_name, documents=documents, labels=labels
        )
        store = corpus_pipeline.run_resumably(spark, data_dir, str(tmp_path / "output"))
        return sorted(row.doc_id for row in store.table("without_2").read().collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    with stop_before_write("without_2"):
        run_pipeline("stopped", [1, 2, 3])
    assert (run_pipeline("reordered", [3, 2, 1]), stage_calls) == ([3], [1, 2, 2])
    assert (run_pipeline("repeated", [1, 2, 3, 3, 3]), stage_calls[3:]) == (
        [3, 3, 3],
        [1, 2],
    )
    assert (
        run_pipeline("labelled", [1, 2, 3], labels=[(1, 0, 0)]),
        stage_calls[5:],
    ) == ([3], [1, 2])
