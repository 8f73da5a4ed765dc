"""Reading folders of plain and compressed text files (contents made up for the tests)."""

import gzip

from velotally.sources import lines_from_text_files, read_text_lines


def test_reads_plain_gzip_and_crlf_recursively(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.csv").write_text("timestamp,cnt\n2015-01-04 08:00:00,1\n\nlast")
    (tmp_path / "b" / "deep").mkdir(parents=True)
    with gzip.open(tmp_path / "b" / "deep" / "two.csv.gz", "wt") as fh:
        fh.write("x,1\r\ny,2\r\n")
    lines = sorted(r.line for r in read_text_lines(spark, str(tmp_path)).collect())
    assert lines == sorted(["timestamp,cnt", "2015-01-04 08:00:00,1", "", "last", "x,1", "y,2"])


def test_text_files_in_line_table_shape(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a\nb\n")
    df = lines_from_text_files(spark, str(tmp_path))
    assert df.columns == ["feed_id", "file_name", "line_no", "line"]
    rows = df.collect()
    assert len(rows) == 2 and all(r.file_name.endswith("one.csv") for r in rows)
