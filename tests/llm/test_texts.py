"""Contamination, sentence pieces and archives against plain Python and the tokenizer's own library."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from velotally.llm import archives, contamination, sentence_pieces


def plain_contamination(text, items):
    words, hit, found = contamination.words_of((text or "").encode()), set(), set()
    for item, content in items:
        own = contamination.words_of((content or "").encode())
        n = min(13, len(own))
        for k in range(len(own) - n + 1) if own else ():
            for i in range(len(words) - n + 1):
                if words[i : i + n] == own[k : k + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("words_at_once", [200_000, 20])
def test_windows_match_brute_force(spark, words_at_once):
    items = [(i, prose(i, 20)) for i in range(4)] + [(10, "just four words here"), (11, None), (12, "..."), (13, "É"), (0, prose(0, 20)), (14, "a a a a a a a a a a a a a a a")]
    passage = prose(1, 20)
    texts = [
        *ODD_TEXTS, passage, f"x {passage.upper()} y", " ".join(passage.split()[2:16]), " ".join(passage.split()[2:14]), f"{passage} {passage}",
        f"{prose(2, 20)}, {prose(3, 20)}", "so just four, WORDS here! just four", "é É caf", "a " * 40, prose(9, 500), *[prose(50 + i, 9) + " " + passage for i in range(20)],
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("n_words", F.lit(0))
    rows = contamination.find_contamination(documents(spark, texts, extra=True), benchmark, words_at_once).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == plain_contamination(texts[r["doc_id"]], items), texts[r["doc_id"]]


def test_empty_benchmark_hits_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in contamination.find_contamination(documents(spark, ["a b", None]), benchmark).collect()] == [0, 0]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_are_those_of_the_library(spark, model):
    import sentencepiece

    texts = [*ODD_TEXTS, "  a  b ", "http://a.example/b?c=1.5e-3, e.g. 'it''s'", "日本語 text\t\ttab\n\n x", " " * 80, "x" * 300, *[prose(i, 60).title() + "!" for i in range(20)]]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentence_pieces.encode(documents(spark, texts, extra=True), model)
    rows = encoded.collect()
    assert len(rows) == len(texts) and all(r["round_trip"] for r in rows)
    for r in rows:
        assert r["token_ids"] == library.encode(texts[r["doc_id"]] or ""), texts[r["doc_id"]]
    assert {r["doc_id"]: r["text"] for r in sentence_pieces.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert sentence_pieces.encode(documents(spark, ["a"]).limit(0), model).collect() == []


def arc_file(version, records):
    """An ARC file as bytes; contents are made up for the test."""
    more = b"" if version == 1 else b"200 - - 0 a.arc "
    about = b"%d 0 test\nfields\n\n" % version
    out = b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain " + more + b"%d\n" % len(about) + about
    for key, payload in records:
        content = b"HTTP/1.1 200 OK\r\nX-Key: %d\r\n\r\n" % key + payload
        out += b"\nhttp://a.example/%d 192.0.2.1 20200102030405 text/html " % key + more + b"%d\n" % len(content) + content
    return out


def test_archives_convert_and_read_back(spark, tmp_path):
    long, tricky = b"<p>" * 400, b"a\r\n\r\nWARC/1.1\r\n\r\n\n" * 80
    versions = {1: [(1, long), (2, b"short"), (3, b""), (7, tricky)], 2: [(4, long), (5, b"short"), (6, "é".encode() * 600), (8, long), (9, tricky)]}
    (tmp_path / "arc").mkdir()
    for version, records in versions.items():
        (tmp_path / "arc" / f"{version}.arc").write_bytes(arc_file(version, records))
    key = F.regexp_extract("head", r"X-Key: (\d+)", 1).cast("long")
    records = archives.read_arc(spark, str(tmp_path / "arc")).withColumn("key", key)
    archives.write_warc(records, archives.find_revisits(records, "key", 1000), "key", str(tmp_path / "warc"))
    back = {r["key"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).withColumn("key", key).collect()}
    ids = {r["record_id"]: k for k, r in back.items()}
    payloads = dict(sum(versions.values(), []))
    assert back.keys() == payloads.keys() and len(ids) == len(back)
    for k, r in back.items():
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payloads[k]), hashlib.sha1(payloads[k]).hexdigest())
        assert r["date"] == "2020-01-02T03:04:05Z" and r["url"] == f"http://a.example/{k}"
    assert {k: ids[r["refers_to_id"]] for k, r in back.items() if r["record_type"] == "revisit"} == {1: 8, 4: 8, 7: 9}


def test_records_without_http_head_keep_content_and_type(spark, tmp_path):
    # Made-up DNS answers; one holds a blank line, and two large ones are equal.
    answers = {"dns:a.example": b"20200102030405\na.example. 60 IN A 192.0.2.1\r\n\r\nend", "dns:b.example": b"", "dns:c.example": b"c" * 1000, "dns:d.example": b"c" * 1000}
    data = arc_file(1, [])
    for url, content in answers.items():
        data += b"\n%s 192.0.2.1 20200102030405 text/dns %d\n" % (url.encode(), len(content)) + content
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "dns.arc").write_bytes(data)
    records = archives.read_arc(spark, str(tmp_path / "arc"))
    assert {r["url"]: bytes(r["payload"]) for r in records.collect()} == answers
    archives.write_warc(records, archives.find_revisits(records, "url", 1000), "url", str(tmp_path / "warc"))
    back = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    assert {r["url"]: (r["payload_digest"], r["content_type"], r["head"]) for r in back} == {u: (hashlib.sha1(c).hexdigest(), "text/dns", None) for u, c in answers.items()}
    assert [r["record_type"] for r in sorted(back, key=lambda r: r["url"])] == ["resource", "resource", "revisit", "resource"]


def test_damaged_archives_are_refused():
    good = arc_file(1, [(1, b"abc")])
    for bad in (good[:-1], b"http://a 1 2 3 4\nabcd", good.replace(b" text/html ", b" ")):
        with pytest.raises(ValueError):
            list(archives.parse_arc(bad))
