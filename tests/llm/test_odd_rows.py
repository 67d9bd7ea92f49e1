"""Every corpus job and the pipeline on nulls, empty and very long texts, repeated rows, clashing columns and no rows."""

import corpus_pipeline
import pytest
from triplens.llm import jobs
from triplens.session import run_dir

LONG = " ".join(f"word is{i}" if i % 50 == 0 else f"some{chr(97 + i % 23)} more{chr(97 + i % 19)}" for i in range(60_000))
EXTRA = "chunk int, bucket string, plan int, epoch int, place int, part int, node int, score int, toxic int"
CLASHING = (1, "x", 1, 1, 1, 1, 1, 1, 1)


def tables(spark, full: bool) -> str:
    """The credentials in these rows are made up for the test."""
    same = "a text that stands here twice, with enough words to be a near duplicate of itself"
    docs = [(1, same, "en", "web", 1), (1, same, "en", "web", 1), (1, "another text under an id that was used before", "en", "web", 1), (2, same, None, None, None),
            (3, None, None, "web", None), (4, "", "en", None, 0), (5, LONG, "en", "web", 1), (6, "secret = 'abcdef123456'", "en", "code", 1), (7, " \n\t", "en", "code", 3),
            (None, same, None, None, None), (None, None, None, None, None)]
    vectors = [(i * 50, v, None) for i, v in enumerate([[1.0, 0.0], [1.0, 0.0], [0.0, 0.0], None, [None, 1.0], [float("nan"), 1.0], [1.0, 0.1]])] + [(None, [1.0, 0.0], 1)]
    pages = [(1, None, None), (2, "u", "x" * 2000), (2, "u", "x" * 2000), (3, "u", "x" * 2000), (None, None, "x")]
    labels = [(1, None, 0), (2, 1, None), (3, 0, 1), (5, 0, 0), (None, None, None), (1, None, 0)]
    folder = run_dir(spark, "odd-rows")
    for name, rows, schema in (
            ("documents", [(*r, *CLASHING) for r in docs], f"doc_id long, text string, lang string, source string, n_chars int, {EXTRA}"),
            ("embeddings", vectors, "vec_id long, embedding array<float>, label int"),
            ("pages", pages, "page_id long, url string, html string"), ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows if full else [], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_rows(spark):
    return tables(spark, True)


@pytest.fixture(scope="module")
def no_rows(spark):
    return tables(spark, False)


ONE_ROW_EACH = {jobs.repeated_passage_removal: 11, jobs.repeated_string_removal: 11, jobs.near_duplicate_documents: 11, jobs.found_secrets: 11,
                jobs.toxicity_scores: 11, jobs.quality_scores: 11, jobs.near_duplicate_vectors: 8, jobs.archived_pages: 5}
OTHERS = (jobs.packed_sequences, jobs.filter_order_audit, jobs.mixed_sources, jobs.best_inner_products, corpus_pipeline.run)


@pytest.mark.parametrize("job", ONE_ROW_EACH, ids=lambda job: job.__name__)
def test_one_row_for_each_input_row(spark, odd_rows, job):
    assert len(job(spark, odd_rows).collect()) == ONE_ROW_EACH[job]


@pytest.mark.parametrize("job", [*ONE_ROW_EACH, *OTHERS], ids=lambda job: job.__name__)
def test_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_packing_and_mixing_use_every_row(spark, odd_rows):
    assert sum(r.start == 0 for r in jobs.packed_sequences(spark, odd_rows).collect()) == 11
    mixed = jobs.mixed_sources(spark, odd_rows).collect()
    assert sum(r.epoch == 0 for r in mixed) == 11


def test_products_leave_out_unusable_vectors(spark, odd_rows):
    found = jobs.best_inner_products(spark, odd_rows).collect()
    assert {r.query_id for r in found} == {0, 50, 100, 300}
    assert all(r.vec_id in {0, 50, 100, 300} - {r.query_id} for r in found)


def test_one_row_of_each_group_stays(spark, odd_rows):
    docs = spark.read.parquet(f"{odd_rows}/documents.parquet")
    stay = corpus_pipeline.without_near_duplicates(spark, docs, odd_rows)
    assert stay.columns == docs.columns
    left = sorted((str(r.doc_id), (r.text or "")[:9]) for r in stay.collect())
    assert left == sorted([("1", "a text th"), ("1", "another t"), ("3", ""), ("4", ""), ("5", "word is0 "), ("6", "secret = "), ("7", " \n\t"), ("None", "a text th"), ("None", "")])


def test_pipeline_keeps_clean_documents(spark, odd_rows):
    rows = corpus_pipeline.run(spark, odd_rows).collect()
    assert {r.doc_id for r in rows} == {1, 3, 4, 5, 6, 7, None}
