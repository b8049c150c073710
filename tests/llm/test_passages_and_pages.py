"""License notices, benchmark passages, page addresses and archives, each against a plain form."""

import base64
import hashlib
import random
import re
import time

import pytest
import regex
from pyspark.sql import functions as F

from cellpulse.llm.contamination import find_passages
from cellpulse.llm.jobs import SITE_RULES
from cellpulse.llm.licenses import PHRASES, SENTENCES, scan_licenses, signature_rules
from cellpulse.llm.url_filter import judge_urls, term_hits, terms_automaton
from cellpulse.llm.warc import archive_round_trip, members, record_bytes


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


LICENSED = [
    "MIT License mit license", "the GNU General Public License, version 3 or later", "CC BY-SA 4.0", "Licensed under the Apache License 2.0", "ccby cc\nby", "mit  license\x00x",
    "gnu general public gnu general public license", None, "", " .. ", "mitlicense xmit license", "École MIT License é", "cc by cc by cc", "submit license", "x" * 100_000, "a " * 30_000 + "mit license",
]


def license_by_hand(text):
    words = words_of(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_license_phrases(spark, data_root, folder):
    odd = spark.createDataFrame([(-i, text) for i, text in enumerate(LICENSED, 1)], "doc_id long, text string")
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").union(odd)
    want = [(str(doc_id), *license_by_hand(text)) for doc_id, text in docs.collect()]
    got = scan_licenses(docs).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(((str(r.doc_id), r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=key) == sorted(want, key=key)
    assert all({*r.base_labels.split(","), ""} <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize(
    "text, labels",
    [
        ("under the GNU General Public License, version 3 or later", "gpl,gpl-3.0-or-later"),
        ("GNU Lesser General Public License v2.1", "lgpl-2.1"),
        ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
        ("CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa-4.0"),
        ("Creative Commons Attribution 3.0", "cc-by-3.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
        ("the 3-clause BSD license", "bsd-3-clause"),
        ("BSD 3-Clause License", "bsd-3-clause"),
        ("BSD 2-Clause", "bsd-2-clause"),
        ("the BSD license (four-clause)", "bsd-4-clause"),
        ("SPDX-License-Identifier: MIT", "mit"),
        ("SPDX-License-Identifier: BSD-3-Clause */ int main", "bsd-3-clause"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0-or-later"),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-2-Clause", "apache-2.0,bsd-2-clause,mit"),
        ("no such thing here", ""),
    ],
)
def test_license_rules(spark, text, labels):
    assert scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == labels


def test_every_license_has_an_spdx_rule(spark):
    labels = sorted({label for *_, label in signature_rules()})
    docs = spark.createDataFrame([(label, f"# SPDX-License-Identifier: {label.upper()}\n") for label in labels], "doc_id string, text string")
    for row in scan_licenses(docs).collect():
        assert {*row.labels.split(",")} - {*row.base_labels.split(",")} <= {row.doc_id} <= {*row.labels.split(",")} and row.score == 1


def passages_by_hand(text, items, window):
    words, hit, owners = words_of(text), set(), set()
    for item_id, item in items:
        parts = words_of(item)
        size = min(window, len(parts))
        runs = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if runs else 0):
            if tuple(words[i : i + size]) in runs:
                hit |= set(range(i, i + size))
                owners.add(item_id)
    digest = hashlib.sha256(",".join(sorted(owners)).encode()).hexdigest()
    return len(words), len(hit), len(owners), digest, bool(hit)


ITEMS = [("b", "one two three four five six seven eight nine ten eleven"), ("a", "Short item"), ("c", None), ("d", " "), ("e", "z " * 12), ("b", "one two three four five six seven eight nine ten eleven"), ("f", "solo")]
TEXTS = ["x one two three four five six seven eight nine ten y", "short, ITEM! short item", "z " * 30, None, "", "solo" * 2, "solo", "one two three four five six seven eight nine", "ONE two three four five six seven eight nine ten eleven one"]


@pytest.mark.parametrize("block_bytes", [1, 8_000_000])
def test_passages_of_odd_rows(spark, block_bytes):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("found", F.lit(1))
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = {r.doc_id: tuple(r)[1:] for r in find_passages(docs, items, block_bytes=block_bytes).collect()}
    assert got == {i: passages_by_hand(text, ITEMS, 10) for i, text in enumerate(TEXTS)}


def test_passages_of_the_tables(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    items = [(str(r.item_id), r.text) for r in read("benchmark").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in read("documents").select("doc_id", "text").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in find_passages(read("documents"), read("benchmark")).collect()}
    assert got == {doc_id: passages_by_hand(text, items, 10) for doc_id, text in texts.items()}
    assert any(row[-1] for row in got.values()) and not all(row[-1] for row in got.values())


def test_tables_without_rows(spark):
    docs, items = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), spark.createDataFrame([], "item_id string, text string")
    assert not any(r.contaminated for r in find_passages(docs, items).collect())
    assert find_passages(docs.limit(0), items).count() == 0 and scan_licenses(docs.limit(0)).count() == 0


URLS = [
    "http://Example.com/en/page?x=1", "https://www.example.com/en/", "http://a.b.example.com/en", "http://shop.net/es/x", "http://net/fr/", "http://internet/fr/", "http://x.org/free/poker", "http://x.org/free/free",
    "http://x.org/freedom", "http://casino.org/", "http://x.com/casino", None, "", "no address", "://", "http://h.org?://u/x", "a\nb://HOST\n/p\n#f", "ftp://É.net/es/#x", "x://y://z",
]


def url_by_hand(url):
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if found else ""
    path = re.split("[?#]", rest[len(host) :])[0] if found else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for rule, verdict in SITE_RULES if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_addresses(spark, data_root):
    odd = spark.createDataFrame([(-i, url) for i, url in enumerate(URLS, 1)], "page_id long, url string")
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").select("page_id", "url").union(odd)
    want = sorted((str(page_id), *map(str, url_by_hand(url)[:3])) for page_id, url in pages.collect())
    got = judge_urls(pages, SITE_RULES).collect()
    assert sorted((str(r.page_id), r.host, r.path, str(r.rule)) for r in got) == want
    verdicts = {r.page_id: r.verdict for r in got}
    assert [verdicts[-URLS.index(url) - 1] for url in ("http://x.org/free/poker", "http://x.org/free/free", "http://x.org/freedom", "http://casino.org/", "http://x.com/casino")] == ["block", "allow", "allow", "block", "allow"]


def test_terms_need_boundaries():
    automaton = terms_automaton(["casino"], ["free", "bet"])
    assert term_hits(automaton, "x.org/casinos/free-bet/free1") == (set(), {"free", "bet"})


PAGES = [(1, "http://a", "same"), (2, "http://b", "same"), (2, "http://b", "same"), (3, None, None), (4, "u\r\nX: y", ""), (5, "é ü", "é\r\n\r\nWARC/1.1\r\n"), (6, "x", "y" * 300_000), (7, "x", "Same")]


def archive_by_hand(rows):
    largest = {}
    for page_id, html in rows:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    out = []
    for page_id, html in rows:
        data, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page_id, len(data), digest, "response" if page_id == first else "revisit", None if page_id == first else first))
    return sorted(out, key=str)


def test_archives_of_odd_pages_and_the_table(spark, data_root):
    odd = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("content", F.lit("x"))
    table = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    for pages in (odd, table, odd.limit(0)):
        got = archive_round_trip(pages).collect()
        assert sorted((tuple(r) for r in got), key=str) == archive_by_hand([tuple(r) for r in pages.select("page_id", "html").collect()])


def test_a_cut_archive_is_an_error():
    import io

    data = record_bytes(1, "u", b"payload", None, False)
    assert len(list(members(io.BytesIO(data * 3), chunk=7))) == 3
    with pytest.raises(ValueError):
        list(members(io.BytesIO(data[:-9])))


def test_every_sentence_shows_its_license(spark):
    """Each sentence as it may stand in a file, with the first of its alternatives."""
    plain = lambda s: re.sub(r"\(\?:([^|)]*)[^)]*\)\??|.\?|\.\{1,\d+\}", lambda m: m[1] or "", s.replace(".{1,", "someone .{1,"))
    docs = spark.createDataFrame([(i, f"// {plain(sentence).capitalize()}.") for i, (sentence, _) in enumerate(SENTENCES)], "doc_id long, text string")
    got = {r.doc_id: (set(r.labels.split(",")), r.score) for r in scan_licenses(docs).collect()}
    assert [s for i, (s, label) in enumerate(SENTENCES) if label not in got[i][0] or got[i][1] < 1] == []


def notices_by_hand(text):
    """Labels of all rules' places but those that lie in another of at least the same priority, by a plain comparison of each two."""
    spaced = f" {'  '.join(words_of(text))} "
    places = []
    for _, priority, expression, label in signature_rules():
        places += [(m.start(), -m.end(), -priority, label) for m in regex.finditer(f" {expression} ", spaced)]
    places.sort()
    inside = lambda i, j: places[j][0] <= places[i][0] and places[j][1] <= places[i][1] and places[j][2] <= places[i][2]
    kept = [p for i, p in enumerate(places) if not any(inside(i, j) and (j < i or places[j][:3] != places[i][:3]) for j in range(len(places)) if j != i)]
    return {label for *_, label in kept}


def test_suppression_between_rules_in_sections(spark):
    """Texts made up of pieces of notices, so that rules overlap in many ways and cross the sections' ends."""
    draw = random.Random(5)
    pieces = "gnu,general,public,license,lesser,gpl,version,v2,3,2,0,or,later,any,apache,mit,bsd,clause,new,cc,by,sa,4,creative,commons,attribution,spdx,identifier,all rights reserved,x".split(",")
    texts = [" ".join(draw.choices(pieces, k=draw.randint(1, 60))) for _ in range(300)] + [" ".join(draw.choices(pieces, k=3000)) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for section in (10_000, 2000):
        got = {r.doc_id: set(r.labels.split(",")) - {""} - set(r.base_labels.split(",")) for r in scan_licenses(docs, section_chars=section).collect()}
        for doc_id, text in enumerate(texts):
            base = {label for phrase, label in PHRASES.items() if f" {phrase} " in f" {text} "}
            assert got[doc_id] == notices_by_hand(text) - base, text[:300]


def test_time_grows_with_the_notices_of_a_text(spark):
    def seconds(notices):
        docs = spark.createDataFrame([(1, "under the MIT License or GPL v2 " * notices)], "doc_id long, text string")
        start = time.perf_counter()
        assert scan_licenses(docs).first().labels == "gpl-2.0,mit"
        return time.perf_counter() - start

    seconds(100)
    assert seconds(20_000) < 4 * max(1.0, seconds(10_000))


@pytest.mark.parametrize(
    "url, verdict",
    [
        ("http://www.casino-win.example.org/en/1", "block"),
        ("https://freeporn.example.org/", "block"),
        ("https://x.example.org/sportwetten/heute", "block"),
        ("https://x.example.org/gl%C3%BCcksspiel", "block"),
        ("https://x.example.org/apuestas-online", "block"),
        ("https://cheap-pills.example.org/", "block"),
        ("https://free-bets.example.org/", "block"),
        ("https://spam-farm.example.org/", "block"),
        ("https://x.example.org/free/frees", "allow"),  # one word in two forms
        ("https://essex.example.org/sussex/middlesex-news", "allow"),
        ("https://x.example.org/scunthorpe/assessment/class", "allow"),
        ("https://x.example.org/news/phishing-report-2024", "allow"),
        ("https://x.example.org/farm/organic-vegetables", "allow"),
        ("https://x.example.org/hotel/free-breakfast", "allow"),
        ("https://x.example.org/specialist/cialist", "allow"),
        ("https://x.example.org/escorting-children-to-school", "allow"),
        ("https://x.example.org/alphabet/bonuses-explained", "allow"),
        ("https://x.example.org/analysis/cocktails", "allow"),
        ("not an address: casino", "block"),
        ("", "allow"),
        (None, "allow"),
    ],
)
def test_addresses_judged_by_their_words(spark, url, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    assert judge_urls(pages).first().verdict == verdict
    assert judge_urls(pages.limit(0)).count() == 0
