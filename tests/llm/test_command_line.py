import pytest

from signalbox.llm.__main__ import JOBS, main


def test_job_writes_one_row_per_document(spark, small_data, tmp_path):
    main(
        ["document_licenses", "--data", small_data, "--output", str(tmp_path / "found")]
    )

    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "found")).count() == docs_df.count()


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
