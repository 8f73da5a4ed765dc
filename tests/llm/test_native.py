"""Quality rules, chat format and secret scan against plain Python."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from velotally.llm import chat_format, quality_rules, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    seen, lines = defaultdict(list), [x for x in text.split("\n") if WORD.search(x)]
    for i in range(len(words) - 4):
        seen[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_ledger_measures_like_plain_python(spark):
    texts = [*ODD_TEXTS, prose(1, 300), "one two three four five six " * 3, "a\nb\na \na\n\n\n| # $", "#### " * 40, "b c d e f g b c d e f x b c d e f"]
    got = {r["doc_id"]: r for r in quality_rules.build_ledger(documents(spark, texts, extra=True)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measured(text), text
    assert got[0]["failed_bits"] & 1  # a null text has too few words


def test_policies_and_ablation_use_the_stored_bits(spark):
    ledger = spark.createDataFrame([(0, 0), (1, 1), (2, 3), (3, 2), (4, 4), (4, 4)], "doc_id long, failed_bits long")
    kept = ledger.where(quality_rules.passes(("few_words", "repeated_words"))).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == [0, 4, 4]
    found = {r["rule"]: (r["failing"], r["only_failing"]) for r in quality_rules.ablate(ledger, ("few_words", "repeated_words", "symbols")).collect()}
    assert found == {"few_words": (2, 1), "repeated_words": (2, 1), "symbols": (2, 2)}
    assert quality_rules.ablate(ledger.limit(0), ("symbols",)).collect() == []


def test_examples_read_back_as_the_conversation(spark):
    # Made-up chat turns, with control strings of the template inside texts.
    turns = [
        (1, 0, "system", "be <kind>"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<\\/s> </s>"), (1, 3, "user", None),
        (2, 0, "assistant", "a"), (2, 1, "assistant", "b\n<s>"), (3, None, None, ""), (4, 1, "user", "x"), (4, 1, "user", "x"), (4, 2, "assistant", ""),
        (5, 0, "[INST]<", "[\\\\/INST]"), (5, 1, "assistant", "<"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("n", F.lit(1))
    examples = chat_format.format_examples(rows)
    assert examples.where("loss_chars > 0 or not is_last").count() == 4
    got = {r["conv_id"]: r for r in chat_format.digest_examples(examples).collect()}
    for conv in range(1, 6):
        said = [((r or ""), (t or "")) for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in said if r == "assistant")
        assert got[conv]["n_turns"] == len(said)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.digest_examples(chat_format.format_examples(rows.limit(0))).collect() == []


def base_spans(text):
    text, found = text or "", []
    kinds = [
        (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    for rank, (pattern, ok) in enumerate(kinds):
        found += [(m.start(), rank, m.end()) for m in re.finditer(pattern, text) if ok(m)]
    return sorted(found)


# Credentials below are made up for the tests.
KEY = "AKIA" + "QWERTY0123456789"
LEAKS = [
    f"é\U0001f600 {KEY} and password = 'hunter22x' PASSWORD:abc token=secret=abcdefg", "api_key: " + "0123456789abcdef" * 2,
    f"{KEY} " + "aB3/" * 10 + " https://db.example.org:99", "https://db.example.org only", "aB3/" * 10, "login: bob\npassword: swordfish", "login: bob",
    f"{KEY}" + " pad" * 200 + " https://far.example.org", "secret=ab secret=abcdef",
]


def test_strong_findings_match_plain_regular_expressions(spark):
    texts = [*ODD_TEXTS, *LEAKS]
    for r in secrets.find_secrets(documents(spark, texts, extra=True)).collect():
        strong = [(s["start"], s["rank"], s["end"]) for s in r["secret_spans"] if s["kind"] in secrets.STRONG]
        assert strong == base_spans(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_weak_parts_count_only_beside_their_complement(spark):
    rows = secrets.find_secrets(documents(spark, LEAKS)).orderBy("doc_id").collect()
    weak = [[s["kind"] for s in r["secret_spans"] if s["kind"] in secrets.WEAK] for r in rows]
    assert weak == [[], [], ["key40", "endpoint"], [], [], ["user"], [], [], []]


def test_redaction_removes_findings_and_nothing_else(spark):
    out = secrets.redact(documents(spark, ["a password=hunter22 b", None, "plain", f"{KEY}!"]))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["a [SECRET] b", None, "plain", "[SECRET]!"]


def test_order_and_offset_do_not_matter_within_reach(spark):
    weak = "aB3/" * 10
    places = [(at, gap) for at in range(0, secrets.SCOPE, 5) for gap in (1, 175, secrets.SCOPE, secrets.SCOPE + 1)]
    texts = [" " * at + a + " " * gap + b for at, gap in places for a, b in ((weak, KEY), (KEY, weak))]
    # An endpoint over many cells, with the identifier in its middle.
    texts.append("https://" + "a." * 400 + KEY + ".b" * 400)
    got = {r["doc_id"]: [s["kind"] for s in r["secret_spans"]] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    for i, (_, gap) in enumerate(p for p in places for _ in range(2)):
        assert ("key40" in got[i]) == (gap <= secrets.SCOPE), (i, gap)
    assert "endpoint" in got[len(texts) - 1]


def test_redaction_keeps_columns_with_clashing_names(spark):
    # The password is made up for the test.
    row = (1, "password=abcdef123 end", "spans", "text copy", "row")
    docs = spark.createDataFrame([row], "doc_id long, text string, secret_spans string, __text string, row string")
    assert [tuple(r) for r in secrets.redact(docs).collect()] == [(1, "[SECRET] end", *row[2:])]
