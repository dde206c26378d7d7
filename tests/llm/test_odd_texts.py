"""Texts built to be misread, very long ones, and tables with clashing columns.

All chats, addresses, numbers and pages here are made up for the tests.
"""

import base64
import hashlib
import io
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from pipelens.llm import chat_format, decontamination, page_text, personal_data, url_rules, warc

MARKS = ["[INST] ", " [/INST]", "</s>", "[ROLE x] ", " [/ROLE]", "[\\INST] ", "<\\/s>", "\\", "[", "<", " ", "\n", "ok", "[ROLE ", "]", "/INST]"]


@pytest.mark.parametrize("seed", range(4))
def test_joined_turns_of_all_roles_read_back(seed):
    rng = random.Random(seed)
    for _ in range(500):
        roles = ["user", "assistant", "system", "a]b%5D", ""]
        turns = [(rng.choice(roles), "".join(rng.choices(MARKS, k=rng.randrange(5)))) for _ in range(rng.randrange(1, 6))]
        text = "".join(chat_format.render(*turn) for turn in turns)
        assert list(chat_format.parse(text)) == turns
    assert chat_format.render("user", "plain [text]") == "[INST] plain [text] [/INST]"


BODY = [f"Part {k} of the body, which is long, goes on, and on, for a while." for k in range(5)]


@pytest.mark.parametrize("name", ["content no-sidebar", "page has-header", "elementor-widget", "post-content"])
def test_containers_named_after_their_looks_keep_their_text(name):
    paragraphs = "".join(f"<p>{t}</p>" for t in BODY)
    page = f"<body><div class='site-menu'>Home</div><div class='{name}'><div class='entry-header'><h1>Title</h1></div>{paragraphs}</div>"
    page += "<div id='main-sidebar'>Of no interest, here, at all.</div><div class='ad'>Buy, now, this.</div></body>"
    assert page_text.main_text(page).split("\n") == ["Title", *BODY]


def test_deeply_nested_pages_take_seconds():
    begin = time.monotonic()
    deep = "<div>" * 100_000 + "".join(f"<p>{t}" for t in BODY)
    assert page_text.main_text(deep).split("\n") == BODY
    each = "".join(f"<div>{BODY[k % 5]}</span></b>" for k in range(20_000))
    assert page_text.main_text(each).count("\n") == 19_999
    assert time.monotonic() - begin < 60


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD, PHONE = r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"


def spans_plainly(text):
    digits = lambda t: [int(d) for d in re.sub("[^0-9]", "", t)]

    def luhn(d):
        return sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0

    valid = [
        lambda t: True,
        lambda t: all(int(p) <= 255 for p in t.split(".")),
        lambda t: 12 <= len(digits(t)) <= 19 and luhn(digits(t)),
        lambda t: 9 <= len(digits(t)) <= 15,
    ]
    found = [(m.start(), k, m.end()) for k, p in enumerate((EMAIL, IP, CARD, PHONE)) for m in re.finditer(p, text) if valid[k](m[0])]
    return sorted(found)


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(6)
    pieces = ["4111 1111 1111 1111", "4111111111111111", "+1 (202) 555-0100", "a.b@c-d.org", "@", "x@y", ".", "-", " ", "+", "10.0.0.1", "999", "0", "256.1.1.1", "7", "(", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 9)))
        assert personal_data.pattern_spans(text) == spans_plainly(text), text
    assert personal_data.pattern_spans("0" * 22 + "999.1.1.1") == []
    assert personal_data.pattern_spans("0" * 22 + "99.1.1.1") == [(0, 1, 30)]


def test_long_logs_take_time_in_proportion():
    line = "10.0.0.1 - ann@example.org [12/Jul/2026:10:00:00] 200 5123 +1 202 555 0100\n"
    text = line * 14_000
    begin = time.monotonic()
    spans = personal_data.pattern_spans(text)
    assert len(spans) >= 3 * 14_000
    assert len(personal_data._reconciled({(k, 0, k + 5) for k in range(0, len(text), 3)}, spans)) > 14_000
    assert len(personal_data.contexts.func(pa.array([text]))[0]) == len(spans) + 1
    assert time.monotonic() - begin < 30


def test_tables_with_clashing_columns(spark):
    words = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(1, f"Read this: {words}.", 10, "x", "y", 5), (2, "Call +1 202 555 0100 or ann@example.org today", 20, "x", None, 6), (3, None, None, None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, `a.b` string, _digest string, row int")
    items = spark.createDataFrame([(9, words)], "item_id long, text string")
    left = decontamination.without_leaks(docs, items)
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == rows[1:]
    clean = personal_data.without_personal_data(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()}[2] == "Call [PHONE] or [EMAIL] today"
    assert [r["a.b"] for r in clean.orderBy("doc_id").collect()] == ["x", "x", None]


class WordTagger:
    """Takes every run without spaces for an email address; a run that a window cuts goes on there."""

    def decode(self, x):
        word = x != personal_data.char_classes(" ")[0]
        before = np.concatenate([np.ones((len(x), 1), bool), word[:, :-1]], axis=1)
        return np.where(word, np.where(before, 2, 1), 0)


@pytest.mark.parametrize("length", [20, 33, 64, 100, 400])
def test_spans_longer_than_a_window_are_found_whole(length):
    # Addresses made up for the test.
    for lead in range(1, 70, 3):
        for address in ("ann(at)" + "mail-" * (length // 5) + "x.example.org", "a" * length + "(at)example(dot)org"):
            text = " " * lead + address + " and " + "more " * 30
            found = personal_data.added_spans([text, ""], [[], []], WordTagger())
            assert found == [[(lead, 0, lead + len(address))], []]


def test_words_of_one_common_url_are_mined_as_one(spark):
    words = "/".join(f"part{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(40))
    urls = [(f"http://a.example.net/{words}", True)] * 30 + [(f"http://b.example.net/news/{k}", False) for k in range(60)]
    labelled = spark.createDataFrame(urls, "url string, bad boolean").select(url_rules.url_tokens(F.col("url")).alias("tokens"), "bad")
    assert url_rules.mine_rules(labelled).select("tokens").distinct().count() == 1
    cases = {"http://c.example.net/x/partba": "block", "http://a.example.net/": "block", "http://b.example.net/news": "allow", "http://c.example.net": "allow"}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: r.verdict for r in url_rules.judged(pages, labelled).collect()} == cases


def test_archives_of_other_writers_are_read():
    def entry(kind, body, *head):
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"

    info, page = b"software: made up for the test\r\n", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>"
    http = "Content-Type: application/http; msgtype=response"
    sha1 = base64.b32encode(hashlib.sha1(b"<p>").digest()).decode()
    heads = [f"sha1:{sha1}", f"SHA-1:{sha1.lower()}", f"md5:{hashlib.md5(b'<p>').hexdigest()}", "blake9:00"]
    data = entry("warcinfo", info) + b"".join(entry("response", page, http, f"WARC-Payload-Digest: {h}") for h in heads)
    rows = list(warc.read_records(io.BytesIO(data), [], "full"))
    assert [r[0] for r in rows] == ["warcinfo"] + ["response"] * 4 and [r[-1] for r in rows] == [info] + [b"<p>"] * 4
    assert [r[5] for r in rows[:2]] == [None, sha1]
    cut = entry("response", page, http, "WARC-Payload-Digest: sha1:AAAA", "WARC-Truncated: length")
    assert list(warc.read_records(io.BytesIO(cut), [], "check"))[0][-2] == 3
    with pytest.raises(ValueError, match="does not have the digest"):
        list(warc.read_records(io.BytesIO(entry("response", page, http, "WARC-Payload-Digest: sha1:AAAA")), [], "check"))
