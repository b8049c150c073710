"""Lexical search, fill-in-the-middle and main texts, each against a plain form."""

import hashlib
import math
import re
from collections import Counter
from html import unescape

import pytest

from cellpulse.llm.fill_in_middle import fill_in_middle, restore_texts
from cellpulse.llm.lexical_search import search_documents
from cellpulse.llm.main_text import extract_main_text, main_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search_by_hand(docs, items, top):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    filled, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            damping = 10 + 90 * c.total() * filled // words if words else 0
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                for t in set(terms_of(text)) if c[t]
            )
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if unknown else doc_id, -score) for rank, (score, unknown, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("block_bytes", [4_000_000, 1000])
def test_search_equals_scoring_every_document(spark, data_root, folder, block_bytes):
    odd = [(-1, "École ÉCOLE a1 b"), (-2, None), (-3, ""), (-4, "..."), (None, "the the the"), (-5, "tie one"), (-6, "tie one"), (-7, "x " * 50_000 + "tie")]
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    asked = [(-1, "École tie"), (-2, None), (-3, "qqqqqqq"), (-4, "tie tie TIE"), (None, "the")]
    items = spark.read.parquet(f"{data_root}/{folder}/benchmark.parquet").select("item_id", "text").union(spark.createDataFrame(asked, "item_id long, text string"))
    got = search_documents(docs.repartition(5), items, top=10, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == search_by_hand(docs.collect(), items.collect(), 10)


def test_search_over_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search_documents(docs.selectExpr("*", "1 AS score", "2 AS number"), items.selectExpr("*", "3 AS rank")).collect()] == [("q", 1, 1)]


def middle_last_by_hand(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if not text or any(sign in text for sign in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if four % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


ODD_TEXTS = [None, "", "a", "é", "<", "<P", "<P>", "x<M>y", "P>", "<<SS>>", "ab" * 100_000, "日本語 text 𝔸𝔹 ", "\n\r\t\x00", "a<b>c<", ">", "S>", "one two"] * 12


@pytest.mark.parametrize("chunk_bytes", [1, 3000, 1 << 22])
def test_middle_last_texts_and_their_way_back(spark, data_root, chunk_bytes):
    odd = spark.createDataFrame([*((-i, text) for i, text in enumerate(ODD_TEXTS)), (None, "no id"), (7, "again")], "doc_id long, text string")
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").union(odd).coalesce(3)
    got = restore_texts(fill_in_middle(docs, chunk_bytes=chunk_bytes), chunk_bytes=chunk_bytes).collect()
    rows = docs.collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((middle_last_by_hand(*r) for r in rows), key=str)
    assert sorted((str(r.doc_id), r.restored) for r in got) == sorted((str(i), text or "") for i, text in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_middle_last_texts_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "doc_id long, text string, output string")
    assert restore_texts(fill_in_middle(docs)).first().restored == "a"
    assert restore_texts(fill_in_middle(docs.limit(0))).collect() == []


def article_by_hand(html):
    """What stands between the article's tags, a line per paragraph or heading."""
    inner = re.search("<article>(.*?)</article>", html or "", re.S)
    parts = re.split(r"</?(?:p|h1)>", inner[1]) if inner else []
    return "\n".join(filter(None, (" ".join(unescape(re.sub("<[^>]+>", "", part.replace("<br>", " "))).split()) for part in parts)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_main_text_is_the_article(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet")
    got = sorted(map(tuple, extract_main_text(pages.withColumn("text", pages.url)).collect()), key=str)
    want = [(page_id, url, article_by_hand(html), len(article_by_hand(html))) for page_id, url, html in pages.select("page_id", "url", "html").collect()]
    assert got == sorted(want, key=str)
    assert extract_main_text(pages.limit(0)).collect() == []


PROSE = "The harbour was built in 1871 and enlarged twice, and <a href=/x>its lighthouse</a> still guides ships into the bay."
COMMENT = "What a lovely article about the harbour, I remember walking there with my family for many years when I was young."
MENU = "".join(f"<li><a href=/{i}>Section number {i}</a>" for i in range(8))
PLAIN = "The harbour was built in 1871 and enlarged twice, and its lighthouse still guides ships into the bay."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<div id=nav><ul>{MENU}</ul></div><div class=post><h2>Harbour</h2><p>{PROSE}<p>Short.</div><div id=comments><article><p>{COMMENT}</article></div>", f"Harbour\n{PLAIN}\nShort."),
        (f"<main class='with-sidebar'><h1>Harbour</h1><p>{PROSE}</p><aside>{COMMENT}</aside></main><footer>{COMMENT}</footer>", f"Harbour\n{PLAIN}"),
        (f"<ul>{MENU}</ul><div><div><p>{PROSE}</p><p>{PROSE}</p></div></div>", f"{PLAIN}\n{PLAIN}"),
        (f"<div class='page sidebar-right'><article><header><h1>Harbour</h1></header><p>{PROSE}</p><form>Mail <input></form></article></div>", f"Harbour\n{PLAIN}"),
        (f"<div class=cookie-notice>{COMMENT}</div><article><p>{PROSE}</p><div class='ad'>{COMMENT}</div></article>", PLAIN),
        (f"<form id=page><h1>Harbour</h1><table><tr><td>{PROSE}<td>1 &lt; 2</table></form>", f"Harbour\n{PLAIN}\n1 < 2"),
        ("<p>a<b>b</p>c<hr>d<br>e<!-- never closed", "ab\nc\nd e"),
        ("<script>if (a < b) '</p>'</script ><style>p {}</style><p title='a > b'>x&nbsp;&amp;\n y</p>", "x & y"),
        ("no markup at all", "no markup at all"),
        ("<html><body></body></html>", ""),
        (None, ""),
    ],
)
def test_main_text_of_other_layouts(html, text):
    assert main_text(html) == text


def test_main_text_of_deep_and_broken_pages():
    for part in ("<div>", "<b>a<p>", "<p>a</b>", '<a title="', "<", "</", "&#", "<script>"):
        assert isinstance(main_text(part * 20_000 + "end"), str)
