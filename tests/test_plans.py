"""Physical-plan checks: validation stays in generated JVM code, and corpora are never windowed in one task."""

from quire.plans import intake, library_search


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_runs_without_python(spark, data_dir):
    for df in (intake.valid_submissions(spark, f"{data_dir}/sf0.001"),
               intake.rejected_submissions(spark, f"{data_dir}/sf0.001")):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text
        assert "WholeStageCodegen" in text or "*(" in text


def test_gold_documents_are_numbered_without_a_global_window(spark, data_dir):
    text = plan_text(library_search.render_gold_documents(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in text
    for line in text.splitlines():
        if "Window [" in line:
            assert "_part" in line  # windows only within one sorted partition
