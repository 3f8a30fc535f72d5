"""Test resuming a pipeline after a failure and rerunning it after its files change. All texts are synthetic."""

from pathlib import Path

import pytest

from sightline.llm.stages import resume_stages
from tests.llm.corpus import make_documents_df, generate_text


class FilterPipeline:
    """Three filter stages over 30 documents. Records which stages run; the one named by ``broken`` fails in a task."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.data = str(folder / "data")
        self.work = str(folder / "work")
        self.add(range(30))

    def add(self, doc_ids):
        docs_df = make_documents_df(
            self.spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in doc_ids]
        )
        docs_df.write.parquet(f"{self.data}/documents.parquet", mode="append")

    def run(self, broken=None):
        self.ran = []

        def make_stage(name, divisor):
            def filter_docs(spark, docs_df, data_dir):
                self.ran.append(name)
                return docs_df.filter(
                    "boolean(raise_error('stopped'))"
                    if name == broken
                    else f"doc_id % {divisor} != 0"
                )

            return name, filter_docs

        return resume_stages(
            self.spark,
            [make_stage("two", 2), make_stage("three", 3), make_stage("five", 5)],
            self.data,
            self.work,
        )


@pytest.fixture
def chain(spark, tmp_path):
    return FilterPipeline(spark, tmp_path)


def test_failed_run_resumes_after_last_completed_stage(spark, chain):
    with pytest.raises(Exception, match="stopped"):
        chain.run(broken="three")
    stage_results = chain.run()
    assert chain.ran == ["three", "five"]
    assert [(result.rows_in, result.rows_out) for result in stage_results] == [
        (30, 15),
        (15, 10),
        (10, 8),
    ]
    output_rows = spark.read.parquet(stage_results[-1].output).collect()
    assert sorted(row.doc_id for row in output_rows) == [1, 7, 11, 13, 17, 19, 23, 29]
    assert chain.run() == stage_results and chain.ran == []


def test_changed_files_trigger_rerun_and_previous_outputs_are_preserved(spark, chain):
    initial_results = chain.run()
    # Simulate a corrupt output file.
    next(Path(initial_results[1].output).glob("*.parquet")).write_bytes(b"damaged")
    assert chain.run()[-1].rows_out == 8 and chain.ran == ["three", "five"]
    chain.add([31])
    assert chain.run()[-1].rows_out == 9 and chain.ran == ["two", "three", "five"]
    assert spark.read.parquet(initial_results[-1].output).count() == 8
