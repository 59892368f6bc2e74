"""Tests for the command-line interface of the corpus jobs."""

import pytest

from knotwork.llm.__main__ import JOBS, main
from tests.llm.corpora import read_sample_rows


def test_job_writes_output(spark, data_dir, tmp_path):
    main(["warc_round_trip", data_dir, str(tmp_path / "result.parquet")])
    assert sorted(read_sample_rows(tmp_path, "result", "page_id")) == sorted(
        read_sample_rows(data_dir, "pages", "page_id")
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
