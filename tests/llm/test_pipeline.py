"""Test that each corpus pipeline stage removes only the bad documents it targets. All texts are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from sightline.sources import files
from sightline.workspace import get_run_folder
from tests.llm.corpus import make_documents_df, generate_text

LONG_TEXT = generate_text("long", 20_000)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)] + [
    (100, LONG_TEXT),
    (101, " "),
    (None, generate_text("no id", 60)),
]
BAD_DOCS_BY_STAGE = {
    "toxicity": [
        (200 + i, f"{generate_text(-i, 60)} stupid moron") for i in range(1, 16)
    ],
    "exact_dedup": [
        (300, generate_text(3, 60).replace(" ", "")),
        (301, None),
        (302, ""),
        CLEAN_DOCS[5],
    ],
    "near_dedup": [(400, f"{LONG_TEXT} more")],
    "decontamination": [(500, f"{generate_text(500, 40)} {generate_text('item', 25)}")],
}


def data_folder(spark, folder, rows):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int("moron" in (text or ""))) for doc_id, text in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 25))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return data_folder(
        spark,
        tmp_path_factory.mktemp("planted"),
        CLEAN_DOCS + sum(BAD_DOCS_BY_STAGE.values(), []),
    )


def test_each_stage_receives_previous_stage_output(spark, planted, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage_fn):
        def wrapper(session, docs_df, folder):
            stage_inputs[name] = docs_df.columns, docs_df.count()
            return stage_fn(session, docs_df, folder)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    scratch_before = files.list_names(spark, get_run_folder(spark))
    encoded_rows = corpus_pipeline.run(spark, planted).collect()
    assert (
        len(files.list_names(spark, get_run_folder(spark))) == len(scratch_before) + 1
    )
    columns, counts = zip(*stage_inputs.values())
    assert list(stage_inputs) == [*BAD_DOCS_BY_STAGE, "bpe_encoding"] and all(
        names == columns[0] for names in columns
    )
    assert [before - after for before, after in zip(counts, counts[1:])] == list(
        map(len, BAD_DOCS_BY_STAGE.values())
    )
    assert {row.doc_id: row.decoded_sha256 for row in encoded_rows} == {
        doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text in CLEAN_DOCS
    }
    assert all(len(row.ids) == row.n_tokens > 0 for row in encoded_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, data_folder(spark, tmp_path, [])).isEmpty()
