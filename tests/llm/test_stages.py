from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chronomart.llm.stages import run_stages
from tests.building import arrow_table, list_data_files
from tests.comparison import collect_sorted_rows


@pytest.fixture
def add_document(tmp_path):
    def write_document(doc_id: int) -> None:
        (tmp_path / "documents.parquet").mkdir(exist_ok=True)
        table = arrow_table("doc_id bigint, text string", [(doc_id, "")])
        pq.write_table(table, tmp_path / "documents.parquet" / f"{doc_id}.parquet")

    write_document(1)
    return write_document


@pytest.fixture
def run(spark, tmp_path, add_document):
    """Provide a runner whose stages append their name to the text; it returns the rows and the stages called."""

    def run_pipeline(
        stage_names: str, failing: str | None = None
    ) -> tuple[list[tuple], str]:
        called_stages = []

        def make_stage(name: str):
            def stage(_spark, docs, _source_dir):
                called_stages.append(name)
                suffix = (
                    F.raise_error("made to fail") if name == failing else F.lit(name)
                )
                return docs.withColumn("text", F.concat("text", suffix))

            return name, stage

        result_df = run_stages(
            spark,
            str(tmp_path),
            list(map(make_stage, stage_names)),
            str(tmp_path / "work"),
        )
        return collect_sorted_rows(result_df), "".join(called_stages)

    return run_pipeline


def test_rerun_resumes_from_failed_stage(run):
    with pytest.raises(PySparkException, match="made to fail"):
        run("abc", failing="b")
    assert run("abc") == ([(1, "abc")], "bc")
    assert run("abc") == ([(1, "abc")], "")


def test_changed_input_or_stage_recomputes_downstream_without_overwriting(
    run, add_document, tmp_path
):
    run("abc")
    initial_files = list_data_files(tmp_path / "work")
    assert run("axc") == ([(1, "axc")], "xc")
    add_document(2)
    assert run("axc") == ([(1, "axc"), (2, "axc")], "axc")
    assert initial_files < list_data_files(tmp_path / "work")
