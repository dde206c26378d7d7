"""Each operator against a plain version on small rows, with null, empty, long and repeated ones.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pipelens.llm import chat_format, decontamination, near_duplicates, page_text, personal_data, quality_rules, repeated_passages, url_rules, warc
from pipelens.llm.piece_sampling import Vocabulary, decoded, model_path, with_pieces
from pipelens.llm.words import Words, text_slices

DOCS = "doc_id long, text string, lang string, quality string"
SPACES = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(SPACES, text or "")


def prose(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [prose(rng, 120) for _ in range(6)]
    near = [" ".join("other" if k == at else w for k, w in enumerate(base[0].split())) for at in (3, 60, 110)]
    passage = prose(rng, 30)
    odd = [None, "", " \n\t", "one", "Two words", "two WORDS", "buy " * 60, "é ß 日本 x", base[1], base[1].upper()]
    mixed = [f"{base[2]}\n{passage} {base[3]}", f"{prose(rng, 25)} {passage}\v{prose(rng, 5)}", passage]
    return [*base, *near, *odd, *mixed, "long " + prose(rng, 60_000, 50_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, "kept as it is") for k, t in enumerate(texts)]
    rows += [rows[0], (None, texts[0], None, None), (None, texts[4], None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def empty(spark, schema=DOCS):
    return spark.createDataFrame([], schema)


def test_words_are_those_of_the_pattern(texts):
    column = pa.array(texts)
    found = [w for part in text_slices(column, 100) for r in [Words(part)] for w in np.diff(r.first)]
    assert found == [len(words(t)) for t in texts]
    w = Words(pa.array(["a b a", "A b"]), fold_case=True)
    assert w.hash[0] == w.hash[2] == w.hash[3] and len(set(w.hash)) == 2


def brute_components(rows, size, percent):
    sets = []
    for _, text in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(frozenset(tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))) if w else frozenset())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                part = [part[j] if p == part[i] else p for p in part]
    least = {p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None) for p in part}
    return sorted(((r[0], len(s), least[p]) for r, s, p in zip(rows, sets, part)), key=str)


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_duplicates.components(docs, size=4).select("id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == brute_components(rows, 4, 80)


def test_one_document_of_each_component_stays(docs):
    kept = near_duplicates.one_per_component(docs)
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    least = {c for i, n, c in brute_components(rows, 5, 80) if n}
    ids = sorted((r.doc_id for r in kept.collect() if words(r.text)), key=str)
    assert ids == sorted(least, key=str)
    assert kept.where("length(trim(coalesce(text, ''))) = 0").count() >= 2


def test_large_group_around_the_similarity_equals_brute_force(spark):
    rng = random.Random(5)
    base = prose(rng, 150, 50_000).split()
    rows = []
    for i in range(90):
        changed = set(rng.sample(range(len(base)), rng.randint(2, 9)))
        rows.append((i, " ".join(f"other{rng.randrange(3)}" if k in changed else w for k, w in enumerate(base))))
    got = near_duplicates.components(spark.createDataFrame(rows, "doc_id long, text string"), size=4)
    found = got.select("id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == brute_components(rows, 4, 80)


def test_parity_bitmaps_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for size in (1, 40, 3_000):
        common, a, b = (rng.integers(0, 2**63, size, np.uint64) for _ in range(3))
        value = np.concatenate([common, a, common, b])
        bits = near_duplicates.parities(np.repeat([0, 1], 2 * size), value, 2)
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= 2 * size


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**63, 300).astype(np.uint64)
    value = np.concatenate([a[:200], a[100:]])
    sig = near_duplicates.superminhash(np.repeat([0, 1], 200), value, 2, 1000)
    assert abs((sig[0] == sig[1]).mean() - 1 / 3) < 0.05


def brute_cut(rows):
    first, out = {}, []
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    places = lambda r: (r[0] is None, r[0] or 0)
    for r in rows:
        w = words(r[1])
        for k in range(len(w) - 19):
            q = tuple(w[k : k + 20])
            first[q] = min(first.get(q, (places(r), k)), (places(r), k))
    for r in rows:
        w = words(r[1])
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            if first[tuple(w[k : k + 20])] < (places(r), k):
                gone[k : k + 20] = [True] * 20
        out.append((r[0], len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("common", [20_000, 1])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", common)
    got = repeated_passages.without_repeats(docs).collect()
    assert sorted(map(tuple, got), key=str) == brute_cut([(r.doc_id, r.text) for r in docs.collect()])


def plain_stats(text):
    w, text = words(text), text or ""
    at = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
    inside = {k + j for k, x in enumerate(at) if at.count(x) > 1 for j in range(8)} if len(w) < 5000 else set()
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_text_statistics_equal_plain_counts(docs):
    more = docs.select("text").union(docs.sparkSession.createDataFrame([("a b\n\na b\n a b\r\nc|d $\na b",)], "text string"))
    for r in more.select("text", quality_rules.text_stats("text").alias("s")).collect():
        assert tuple(r.s)[:5] == plain_stats(r.text)


def test_quality_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(2)
    good = [prose(rng, 80).replace("w", "word").translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(300)]
    junk = ["### ".join(g.split()) for g in good[:12]] + ["!! ".join(g.upper().split()) for g in good[12:24]] + ["a " * 90, "", None]
    docs = spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(good + junk)], DOCS)
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(300))
    assert quality_rules.good_documents(empty(spark)).count() == 0


def test_leaks_are_found_with_other_values(spark):
    item = "On the way home young Ann has 3 red pens in a bag and then Ann buys 5 more pens in town."
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, item)], "item_id long, text string")
    cases = {
        item: True, f"Before. {item.upper()} after": True, item.replace("Ann", "Bob").replace("3", "4").replace("5", "9"): True,
        item.replace("Ann has 3", "Bob has 4").replace("Ann buys 5", "Tim buys 4"): False, "too short": False, "": False, None: False,
    }
    docs = spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(cases)], DOCS)
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, leaked in enumerate(cases.values()) if not leaked}
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == len(cases)


def test_a_passage_copied_word_for_word_is_a_leak_whatever_follows(spark):
    item = "On the way home young Ann has 3 red pens in a bag and then Ann buys 5 more pens in town."
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.replace("then Ann", "then Tim"), None, "x")], DOCS)
    assert decontamination.without_leaks(docs, benchmark).count() == 0


def test_names_that_open_sentences_may_differ(spark):
    benchmark = spark.createDataFrame([(1, "Ann has 3 pens. Bob has 5 pens. How many pens do they have?")], "item_id long, text string")
    cases = {
        "Tom has 7 pens. Sue has 2 pens. How many pens do they have?": True,
        "We know that Tom has 7 pens. Sue has 2 pens. How many pens do they have?": True,
        "Tom has 7 pens. Tom has 2 pens. How many pens do they have?": False,
    }
    docs = spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(cases)], DOCS)
    kept = {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()}
    assert kept == {k for k, leaked in enumerate(cases.values()) if not leaked}


def test_every_item_that_shares_a_passage_is_reported(spark):
    item = "On the way home young Ann has 3 red pens in a bag and then Ann buys 5 more pens in town."
    rows = [(1, item), (2, item), (2, item), (3, item.replace("3", "4")), (None, item), (4, "other words " * 9)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    docs = spark.createDataFrame([(7, f"Before. {item}"), (7, item), (8, None)], "doc_id long, text string")
    got = decontamination.leaks(docs, benchmark, "doc_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(7, i, len(item.split()) - 12, True) for i in (1, 2, 3, None)] * 2, key=str)


def test_pieces_decode_to_the_text_and_do_not_depend_on_partitions(docs):
    vocabulary = Vocabulary(model_path())
    pieces = with_pieces(docs.withColumn("pieces", F.lit(1)), vocabulary)
    back = pieces.select("text", decoded(F.col("pieces"), vocabulary).alias("back"))
    assert back.where("coalesce(text, '') != back").count() == 0
    again = with_pieces(docs.repartition(7), vocabulary).select("doc_id", "text", "pieces")
    assert again.exceptAll(pieces.select("doc_id", "text", "pieces")).count() == 0


def test_sampling_follows_the_lattice_probabilities():
    v = Vocabulary(model_path())
    drawn = v.encode(pa.array(["then"] * 20_000), np.arange(20_000, dtype=np.uint64)).to_pylist()
    names = {t: i for i, t in enumerate(v.text) if i > 258}
    score = {i: s for _, _, ids, scores, _ in v.by_size for i, s in zip(ids.tolist(), scores.tolist())}
    ways = [[b" then"], [b" th", b"en"], [b" t", b"hen"]]
    weight = [np.exp(sum(score[names[p]] for p in way)) for way in ways]
    seen = [sum(d == [names[p] for p in way] for d in drawn) for way in ways]
    assert np.allclose(np.array(seen) / sum(seen), np.array(weight) / sum(weight), atol=0.02)


def test_personal_data(spark):
    text = "Mail ann.b@mail.example.org or x@y, host 10.0.0.300 and 10.0.0.30; card 4539 1488 0343 6467, call +49 170 1234567."
    spans = [(text[a:b], personal_data.KINDS[k]) for a, k, b in personal_data.pattern_spans(text)]
    assert spans == [("ann.b@mail.example.org", "email"), ("10.0.0.30", "ip"), ("4539 1488 0343 6467", "card"), ("+49 170 1234567", "phone")]
    docs = spark.createDataFrame([(1, text, None, "x"), (2, None, None, "x"), (3, "é clean text of 2024", None, "x"), (None, "", None, "x")], DOCS)
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean == {1: "Mail [EMAIL] or x@y, host 10.0.0.300 and [IP]; card [CARD], call [PHONE].", 2: None, 3: "é clean text of 2024", None: ""}


def test_tagger_learns_hidden_forms():
    rng = random.Random(3)
    number = lambda: ".".join(str(rng.randrange(1, 255)) for _ in range(4))
    sample = [f"{prose(rng, 9)} {number()} {prose(rng, 9)}" for _ in range(300)]
    x, y = personal_data.training_windows(sample)
    held = np.arange(len(x)) % 5 == 0
    tagger = personal_data.CharTagger(9).fit(x[~held], y[~held], steps=150)
    right = tagger.decode(x[held]) == y[held]
    assert right[y[held] > 0].mean() > 0.9 and right[y[held] == 0].mean() > 0.95


def test_main_text_of_a_page():
    html = """<body><div id=menu><a href=x>Home</a></div><header>Site</header><div><h2>Title &amp; more</h2>
      <p>Some text, that goes on &mdash; and on,\n for a while.<p>Second <i>par</i>t, also long<br>enough to count.<ul><li>one<li>two</ul><p>Short
      <form>Name <input></form><script>var t="</p>";</script></div><section class="reader-comments"><p>I, for one, like this very much.</p></section>
      <aside>More</aside><div class=ad>Buy, now, this.</div><footer>&copy; us</footer>"""
    assert page_text.main_text(html).split("\n") == [
        "Title & more", "Some text, that goes on — and on, for a while.", "Second part, also long enough to count.", "one", "two", "Short",
    ]
    assert [page_text.main_text(t) for t in ("", "<", "<nav>a</nav>", "<p>Just this.")] == ["", "<", "", "Just this."]


def test_main_text_keeps_the_lead_and_links_in_the_text():
    lead, body = "The lead, in a part of its own, says it all.", [f"Part {k} of the body, which is long, goes on, and on, for a while." for k in range(20)]
    paragraphs = "".join(f"<p>{t}</p>" for t in body)
    html = f"<body><div><a href=x>Home</a></div><div><p>{lead}</p></div><div>{paragraphs}</div><div><a href=y>Next</a></div></body>"
    assert page_text.main_text(html).split("\n") == [lead, *body]
    link = "<p><a href=x>The whole report</a></p>"
    assert page_text.main_text(f"<body><article>{paragraphs}{link}</article></body>").split("\n") == [*body, "The whole report"]
    assert page_text.main_text(f"<body><div><p>{lead}</p>{link}{paragraphs}</div></body>").split("\n") == [lead, "The whole report", *body]


def test_chats_read_back(spark):
    marks = ["</s>", "[INST] a [/INST]", "[\\INST] \\", "<\\\\/s>", "[ROLE x] y [/ROLE]", " ", "", "[", "<</s>"]
    for role in ("user", "assistant", "system", "a]%5D", ""):
        assert list(chat_format.parse("".join(chat_format.render(role, m) for m in marks))) == [(role, m) for m in marks]
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (2, 0, None, None), (None, None, "assistant", "x"), (1, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1][1:5] == (3, sha("user\na\nassistant\nb</s>\nassistant\nc\n"), 6, sha("b</s>c"))
    assert got[2][1:5] == (1, sha("\n\n"), 0, sha("")) and got[None].n_turns == 1
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_archives(spark, tmp_path):
    rows = [(3, "http://a/x y\r\nz", "same"), (1, "http://b", "same"), (2, None, None), (5, "u", ""), (None, "v", "WARC/1.1\r\n\r\n"), (7, "w", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archive(pages, str(tmp_path / "a"))
    assert files.agg(F.sum("records")).first()[0] == len(rows)
    got = {r.record_id: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert got["<urn:page:3>"].refers_to == "<urn:page:1>" and got["<urn:page:3>"].payload_bytes == 4
    assert got["<urn:page:5>"].refers_to == "<urn:page:2>" and got["<urn:page:3>"].target_uri == "http://a/x%20y%0D%0Az"
    assert bytes(got["<urn:page:>"].payload) == b"WARC/1.1\r\n\r\n" and bytes(got["<urn:page:7>"].payload) == "é".encode()
    one = warc.read_archive(spark, str(tmp_path / "a"), "none").where("record_type = 'revisit' and payload_bytes = 4")
    assert [r.record_id for r in one.collect()] == ["<urn:page:3>"]


def test_files_of_failed_tasks_are_not_read(spark, tmp_path, monkeypatch):
    write = warc.write_archive

    def repeated(pages, folder):
        write(pages, folder)
        # A file cut short, made up for the test.
        (tmp_path / "half.warc.gz").write_bytes(b"\x1f\x8b")
        os.link(tmp_path / "half.warc.gz", os.path.join(folder, "half.warc.gz"))
        return write(pages, folder)

    monkeypatch.setattr(warc, "write_archive", repeated)
    for name, n in (("some", 9), ("none", 0)):
        pages = spark.range(n).selectExpr("id as page_id", "'http://a' as url", "string(id) as html")
        pages.write.parquet(str(tmp_path / name / "pages.parquet"))
        if n == 0:
            monkeypatch.setattr(warc, "write_archive", write)
        assert sorted(r.page_id for r in warc.archived_pages(spark, str(tmp_path / name)).collect()) == list(range(n))


def test_url_rules(spark):
    urls = [("http://spam.example.net/win/1", True)] * 30 + [("http://spam.example.net/news/1", False)] * 30 + [("http://ok.example.net/win/1", False)] * 30
    labelled = spark.createDataFrame(urls, "url string, bad boolean").select(url_rules.url_tokens(F.col("url")).alias("tokens"), "bad")
    cases = {
        "http://m.SPAM.example.net/win?x": ("m.spam.example.net", "/win", None, "block"),
        "http://spam.example.net/news": ("spam.example.net", "/news", None, "allow"),
        "https://a.example.org/en/12#t": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.example.org/fr": ("a.example.org", "/fr", "org/", "allow"), "x.com/de/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in cases], "url string, index string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged(pages, labelled).collect()}
    assert got == cases
    assert url_rules.judged(pages, labelled.limit(0)).where("verdict = 'block'").count() == 1


def test_labels_belong_to_the_document_in_the_url(spark, tmp_path):
    ends = ("", "/", ".html", "?page=2", "#top")
    hosts = ("bad.example.net", "good.example.net")
    pages = [(k, f"http://{hosts[k % 2]}/en/{1000 - k}{ends[k % 5]}") for k in range(100)] + [(100, "http://bad.example.net/about"), (101, None)]
    labels = [(1000 - k, k % 2, 0) for k in range(100)] + [(k, 1 - k % 2, 0) for k in range(100)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.page_id: r.verdict for r in url_rules.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {k: "allow" if k % 2 else "block" for k in range(101)} | {101: "allow"}


def test_pipeline_runs_on_odd_tables(spark, docs, tmp_path):
    import corpus_pipeline

    names = "doc_id long, text string, lang string, source string, n_chars long"
    letters = F.translate("text", "0123456789", "abcdefghij").alias("text")
    table = docs.select("doc_id", letters, "lang", F.col("quality").alias("source"), F.length("text").cast("long").alias("n_chars"))
    for name, rows in (("full", table), ("none", empty(spark, names))):
        rows.write.parquet(os.path.join(tmp_path, name, "documents.parquet"))
        spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(os.path.join(tmp_path, name, "benchmark.parquet"))
        out = corpus_pipeline.run(spark, os.path.join(tmp_path, name))
        assert out.columns == [*table.columns, "pieces", "n_pieces"]
        assert (out.count() > 0) == (name == "full")
