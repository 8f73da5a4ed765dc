"""The command line runs a report from text files to a tuple-text file.

The export below is made up for the test, with one deliberately broken line.
"""

import os

from velotally.__main__ import main


def test_cli_total_by_hour_from_text(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "2015-01.csv").write_text(
        "timestamp,cnt\n2015-01-04 08:00:00,5\n2015-01-04 08:00:00,7\n2015-01-04 09:00:00,x\n"
    )
    out = str(tmp_path / "out")
    main(["total_by_hour", str(tmp_path / "in"), out])
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert open(os.path.join(out, part[0])).read().splitlines() == ["(08,12)"]
    q = spark.read.parquet(out + "_quarantine").collect()
    assert [r.line for r in q] == ["2015-01-04 09:00:00,x"]


def test_cli_ignores_extra_arguments_and_needs_two(spark, tmp_path):
    import pytest

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("2015-01-04 08:00:00,5,1,1,1,1,1,0.0,1.0,3.0\n")
    main(["avg_by_month_weekend", str(tmp_path / "in"), str(tmp_path / "out"), "extra", "more"])
    part = [f for f in os.listdir(tmp_path / "out") if f.startswith("part-")]
    assert open(os.path.join(tmp_path / "out", part[0])).read().splitlines() == ["((01,1.0),5.0)"]
    with pytest.raises(SystemExit):
        main(["avg_by_month_weekend", str(tmp_path / "in")])


def test_equal_lines_of_text_files_all_count(spark, tmp_path):
    from velotally.plans.jobs import landed_table, landing_quarantine

    (tmp_path / "a.csv").write_text("2015-01-04 08:00:00,5\n" * 3 + "x\n" * 4 + "\n" * 3)
    main(["land_lines", str(tmp_path / "a.csv"), str(tmp_path / "land")])
    assert landed_table(spark, str(tmp_path / "land")).count() == 3
    assert landing_quarantine(spark, str(tmp_path / "land")).count() == 7
    main(["total_by_hour", str(tmp_path / "a.csv"), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out_quarantine")).count() == 7


def test_landing_again_adds_the_lines_a_text_file_has_gained(spark, tmp_path):
    from velotally.plans.jobs import landed_table, landing_quarantine

    file, land = tmp_path / "a.csv", str(tmp_path / "land")
    for text, landed, quarantined in [
        ("2015-01-04 08:00:00,5\n" * 2 + "x\n", 2, 1),
        ("2015-01-04 08:00:00,5\n" * 3 + "2015-01-04 09:00:00,7\n" + "x\n" * 2 + "y\n", 4, 3),
        ("2015-01-04 08:00:00,5\n" * 3 + "2015-01-04 09:00:00,7\n" + "x\n" * 2 + "y\n", 4, 3),
    ]:
        file.write_text(text)
        main(["land_lines", str(file), land])
        assert (landed_table(spark, land).count(), landing_quarantine(spark, land).count()) == (landed, quarantined)


def test_inputs_joined_by_commas(spark, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text("2015-01-04 08:00:00,5\n")
    main(["total_by_hour", f"{tmp_path}/{{a,b}}.csv,{tmp_path}/c.csv", str(tmp_path / "out")])
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == ["(08,15)"]


def test_fail_on_reject_holds_for_all_reports_and_is_refused_for_landing(spark, tmp_path):
    import pytest

    (tmp_path / "a.csv").write_text("2015-01-04 08:00:00,x\n")
    with pytest.raises(Exception, match="rejected line"):
        main(["all_reports", str(tmp_path / "a.csv"), str(tmp_path / "out"), "--fail-on-reject"])
    with pytest.raises(SystemExit):
        main(["land_lines", str(tmp_path / "a.csv"), str(tmp_path / "land"), "--fail-on-reject"])
