import pytest

from shorelens.llm.stages import run_stages


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def never_called(spark, docs, data_dir):
    pytest.fail("A finished stage ran again")


def test_rerun_resumes_after_last_completed_stage(spark, odd_dir, tmp_path):
    failing_stages = [
        ("teens", make_filter_stage("doc_id BETWEEN 10 AND 19")),
        ("even", make_filter_stage("raise_error('stopped') IS NULL")),
    ]
    with pytest.raises(Exception, match="stopped"):
        run_stages(spark, failing_stages, odd_dir, str(tmp_path))
    assert not (tmp_path / "even").exists()

    tables = run_stages(
        spark,
        [("teens", never_called), ("even", make_filter_stage("doc_id % 2 = 0"))],
        odd_dir,
        str(tmp_path),
    )
    assert tables["teens"].count() == 10
    assert sorted(row.doc_id for row in tables["even"].collect()) == [
        10,
        12,
        14,
        16,
        18,
    ]


def test_rejects_existing_output_from_different_corpus_or_stages(
    spark, odd_dir, empty_dir, tmp_path
):
    passthrough_stage = make_filter_stage("true")
    run_stages(spark, [("last", passthrough_stage)], empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="new output folder"):
        run_stages(spark, [("last", passthrough_stage)], odd_dir, str(tmp_path))
    with pytest.raises(ValueError, match="new output folder"):
        run_stages(
            spark,
            [("first", passthrough_stage), ("last", passthrough_stage)],
            empty_dir,
            str(tmp_path),
        )
