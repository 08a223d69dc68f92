"""Test the CLI for running named document queries."""

from __future__ import annotations

from tallyline.llm.__main__ import main
from tests.llm.corpus import read_documents


def test_prints_or_writes_query_result(spark, small_dir, tmp_path, capsys):
    main(["personal_data", "--data", str(small_dir)])
    assert "n_email" in capsys.readouterr().out
    main(
        ["personal_data", "--data", str(small_dir), "--output", str(tmp_path / "found")]
    )
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        read_documents(small_dir)
    )
