"""Secrets, quality, page text and token packing on small made-up texts."""

import base64
import bz2
import gzip
import os
import tracemalloc
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm.main_text import extract_pages, extract_text
from emporium.llm.quality import fit_quality, score_quality
from emporium.llm.secret_scan import KINDS, find_secrets, scan_secrets, scan_text
from emporium.llm.token_packing import best_fit, encoding, pack_documents

# Invented for the test; no real credential.
SECRET = "password = hunter2abc"


def test_base_patterns():
    text = "Token: abc, API_KEY='abcdef/1' AKIA" + "A1" * 8 + " AKIA12 " + "0f" * 12 + " passwd=12345"
    assert [(text[a:b], k) for a, k, b in find_secrets(text)] == [
        ("API_KEY='abcdef/1", 0), ("AKIA" + "A1" * 8, 1), ("0f" * 12, 2),
    ]


@pytest.mark.parametrize(
    "encode",
    [
        lambda s: quote(s, safe=""),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: quote(base64.b64encode(gzip.compress(base64.b64encode(s.encode()))).decode(), safe=""),
    ],
)
def test_nested_layers_map_to_the_encoded_text(encode):
    hidden = encode(SECRET)
    readable, spans, layers = scan_text(f"é {hidden} end")
    assert readable == [] and layers >= 1
    (start, kind, end), = spans
    assert kind == 0 and 2 <= start < end <= 2 + len(hidden)
    assert end - start >= 0.8 * len(hidden) - 4


@pytest.mark.parametrize(
    "hidden",
    [
        "password&quot; : &quot;hunter2abc&quot;",
        "".join(f"\\u{{{ord(c):x}}}" for c in SECRET),
        base64.b64encode(SECRET.encode("utf-16-le")).decode(),
        base64.b64encode(SECRET.encode("utf-16")).decode(),
        base64.encodebytes(("x" * 39 + " " + SECRET).encode()[: 57 + 1]).decode().replace("\n=", "="),
        base64.b64encode(gzip.compress(SECRET[:12].encode()) + gzip.compress(SECRET[12:].encode())).decode(),
        base64.b64encode(gzip.compress(b"some words \n" * 6_000_000 + SECRET.encode())).decode(),
    ],
    ids=["entities", "braces", "utf-16", "utf-16 with mark", "short last line", "two members", "far into a stream"],
)
def test_less_common_layers_are_read_to_their_end(hidden):
    readable, spans, _ = scan_text(f"é {hidden} end")
    assert "assign" in {KINDS[k] for _, k, _ in spans} - {KINDS[k] for _, k, _ in readable}
    assert all(2 <= a < b <= 2 + len(hidden) for a, _, b in spans)


def test_the_same_encoded_secret_is_found_in_each_place():
    hidden = base64.b64encode(SECRET.encode()).decode()
    _, spans, _ = scan_text(f"{hidden} and {hidden}")
    assert len(spans) == 2

@pytest.mark.parametrize("around", ["/files/{}", "key_{}", "{}/next", "a/{}/b", "ab-{}", "{}\nThen it went on"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, bz2.compress])
def test_base64_is_found_beside_characters_of_its_alphabet(around, pack):
    # Text and password are invented for the test.
    hidden = base64.b64encode(pack(f"We met at the café on Monday; {SECRET}; see you there soon.".encode())).decode().rstrip("=")
    text = f"See {around.format(hidden)} end"
    (start, kind, end), = scan_text(text)[1]
    first = text.index(hidden)
    assert kind == 0 and first <= start < end <= first + len(hidden)
    if pack is bytes:
        assert SECRET.encode() in base64.b64decode(hidden[(start - first) // 4 * 4 : -(-(end - first) // 4) * 4] + "==")
        assert "\n" in around or end - start <= len(SECRET) * 4 / 3 + 2  # over line breaks, the stretch counts as a whole


def test_secrets_of_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, SECRET), (3, "x " * 50_000 + SECRET)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [len(r.readable) for r in got] == [0, 0, 0, 1, 1]
    assert got[4].spans[0].start == 100_000


def test_quality_separates_held_out_texts(spark):
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"), F.lit(9).alias("score"),
        F.when(F.col("id") % 3 == 0, F.repeat(F.lit("BUY NOW!! "), 30))
        .otherwise(F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.substring(F.sha2((i * F.col("id")).cast("string"), 256), 1, 6))))
        .alias("text"),
    )
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    odd = spark.createDataFrame([(-1, 0, None), (-2, 0, "")], "doc_id long, score int, text string")
    scored = {r.doc_id: r.score for r in score_quality(docs.unionByName(odd), fit_quality(docs, labels)).collect()}
    assert all((scored[i] > 0.7) == (i % 3 != 0) for i in range(400, 600))
    assert scored[-1] == scored[-2]
    unlearned = score_quality(docs, fit_quality(docs, labels.where("false")))
    assert {r.score for r in unlearned.collect()} == {0.5}


def test_pages_follow_the_path_of_their_host(spark):
    page = (
        "<html><body><nav><a href=/>Home</a></nav><div class='box-{0}'><h1>Title {0}</h1><p>Some &amp; text\n here<br>of page {0}."
        "<p>More of it<script>var a = '<p>no</p>';</script></div><div class='comments'><p>" + "I disagree. " * 40 + "</div>{1}"
    )
    aside = "<section><p>" + "An unrelated but long note. " * 9 + "</section>"
    rows = [(i, "https://a.example/x", page.format(i, aside if i == 3 else "")) for i in range(4)]
    rows += [(8, None, None), (9, "nonsense", "<p>Alone"), (9, "nonsense", "<p>Alone"), (10, "http://b.example", "")]
    got = sorted((r.page_id, r.text) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert got[:4] == [(i, f"Title {i}\n\nSome & text here of page {i}.\n\nMore of it") for i in range(4)]
    assert got[4:] == [(8, ""), (9, "Alone"), (9, "Alone"), (10, "")]


BODY = "<p>" + "The river rose again during the night. " * 30 + "</p>"
LEAD = "After three days of rain the old bridge is closed to all traffic."


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=post><h1>High water</h1><div class=lead>{lead}</div><div class=body>{body}</div></div>",
        "<article><h1>High water</h1><p>{lead}</p><div><div class=entry>{body}</div></div></article>",
        "<div class='post has-comments'><h1>High water</h1><p>{lead}</p>{body}</div>",
        "<div class='content no-ads comments-open'><h1>High water</h1><p>{lead}</p>{body}</div>",
        "<div class=consent><h1>High water</h1><p>{lead}</p>{body}</div>",
    ],
)
def test_whole_article_is_kept_in_any_layout(layout):
    page = (
        "<body><div class=top><a href=/>Home</a> <a href=/news>All the news of the day</a></div>" + layout.format(lead=LEAD, body=BODY)
        + "<div class=comments><h2>Comments</h2><p>" + "I saw it too. " * 200 + "</p></div><div class=more><a href=/b>More stories</a></div>"
    )
    title, lead, body = extract_text(page).split("\n\n")
    assert (title, lead) == ("High water", LEAD) and body.count("The river rose") == 30


def test_packing_loses_no_token(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = {1: "short", 2: "a longer text, " * 300, 3: None, 4: "", 5: "ünïcödé\n\n<|endoftext|> 12", 6: "x" * 5000}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, ids int")
    pieces = {}
    for row in pack_documents(docs, rank_file, row_tokens=64).collect():
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == 64 and row.position_resets == row.cu_seqlens[:-1] and row.cu_seqlens[-1] == row.n_tokens
        for i, doc in enumerate(row.doc_ids):
            pieces.setdefault(doc, []).append((row.first_tokens[i], ids[row.cu_seqlens[i] : row.cu_seqlens[i + 1]].tolist()))
    with open(rank_file, "rb") as f:
        tokenizer = encoding(f.read())
    read = {d: tokenizer.decode(sum((p for _, p in sorted(v)), [])[:-1]) for d, v in pieces.items()}
    assert read == {i: t for i, t in texts.items() if t}


def test_best_fit_takes_the_fullest_row_that_fits():
    assert best_fit([6, 5, 4, 3, 2, 10], 10) == [[5], [0, 2], [1, 3, 4]]
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 3000).tolist()
    rows = best_fit(lengths, 100)
    assert sorted(i for r in rows for i in r) == list(range(3000))
    assert all(sum(lengths[i] for i in r) <= 100 for r in rows) and len(rows) <= 1.03 * sum(lengths) / 100


PROSE = "A long sentence about something that happened in the town yesterday evening, told in full. "


def test_an_article_inside_a_form_is_kept():
    body = f"<h1>Title</h1><p>{PROSE * 5}</p>"
    page = f"<body><form action='/'><div class='content'>{body}</div></form><form><p>Search the site</p><input></form></body>"
    assert extract_text(page) == "Title\n\n" + (PROSE * 5).strip()


def test_pages_of_another_layout_are_whole(spark):
    usual = [(i, "http://h.com/", f"<div class='a'><div class='text'><p>{i} {PROSE * 4}</p></div></div>") for i in range(5)]
    other = f"<div class='a'><div class='text'><p>Only a teaser</p></div></div><section><h2>News</h2><p>{PROSE * 40}</p></section>"
    pages = spark.createDataFrame([*usual, (9, "http://h.com/", other)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert (PROSE * 40).strip() in got[9] and got[3] == f"3 {PROSE * 4}".strip()


def test_deeply_nested_pages_take_little_memory():
    page = "<div class='column main'>" * 50_000 + f"<p>{PROSE * 3}</p>"
    tracemalloc.start()
    assert extract_text(page) == (PROSE * 3).strip()
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
