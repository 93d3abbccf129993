"""Tests for reuse and invalidation of cached stage results."""

from pathlib import Path

from orderflow.llm.stages import StageResults
from orderflow.sources.scratch import materialize
from tests.comparing import assert_rows_equal


def test_reuses_cached_result_until_input_files_change(spark, tmp_path):
    input_dir = tmp_path / "input [1]"
    input_dir.mkdir()

    def run_stage_and_count(num_rows):
        results = StageResults.of_inputs(
            spark, str(tmp_path / "work [1]"), [str(input_dir)]
        )
        return results.result("stage", lambda: spark.range(num_rows)).count()

    (input_dir / "a").write_text("first")
    assert [run_stage_and_count(1), run_stage_and_count(2)] == [1, 1]
    (input_dir / "a").write_text("changed")
    assert run_stage_and_count(3) == 3
    (input_dir / "b").write_text("added")
    assert run_stage_and_count(0) == 0


def test_stage_deletes_scratch_files_and_retains_result(spark):
    scratch_files = []

    def compute():
        df = materialize(spark.range(2))
        scratch_files.extend(Path(uri.removeprefix("file:")) for uri in df.inputFiles())
        assert scratch_files and all(path.exists() for path in scratch_files)
        return df

    assert_rows_equal(
        StageResults.in_scratch(spark).result("stage", compute), [(0,), (1,)]
    )
    assert not any(path.exists() for path in scratch_files)
