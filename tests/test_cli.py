"""The command-line runner."""

import tempfile

from tejado.__main__ import jobs, main

from conftest import table_dir


def test_lists_and_runs_a_job(spark, capsys):
    assert "city_summary" in jobs() and "listings_final_job" in jobs()
    assert main(["--list"]) == 0
    assert "city_summary" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="tejado-cli-") + "/summary"
    assert main(["city_summary", table_dir("sf0.001"), out, "--format", "csv"]) == 0
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["city", "properties_sold", "average_price"] and written.count() > 0
