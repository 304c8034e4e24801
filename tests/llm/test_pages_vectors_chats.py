"""Page, vector and chat operators on rows made up for these tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.llm import chat_format, page_text, permutation_index, warc
from salesloom.llm.files import new_folder

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav>Menu</nav>
<article class="post"><h1>Head &amp; line</h1><p>One <b>tw</b>o<br>three <a title="x>y">link</a>
 four<p>Five &lt;b&gt; &#233;<div class="ad-slot">BUY</div><script>if(a<b){"</p>"}</script>
<section id="comments"><p>me too</p></section></article><div>beside</div><footer>F</footer>"""


def test_article_text_without_its_surroundings():
    assert page_text.blocks_of(PAGE) == (["Head & line", "One two three link four", "Five <b> é"], [])


def test_elements_without_an_end_tag_end_where_the_next_starts():
    for html, want in [
        ('<p class="ad">Buy<p>Real text</p><p>More</p>', ["Real text", "More"]),
        ('<p class="ad">Buy<div>Real</div>', ["Real"]),
        ('<ul><li class="ad">Buy<ul><li>now</ul><li>Real</ul>', ["Real"]),
        ('<dl><dt class="ad">Buy<dd>Real</dl>', ["Real"]),
        ('<table><tr class="ad"><td>Buy<table><tr><td>now</table><tr><td class="ad">Buy<td>Real</table>', ["Real"]),
        ('<div class="ad"><p>Buy<p>now</div><p>Real', ["Real"]),
    ]:
        assert page_text.blocks_of(f"<article>{html}</article>") == (want, [])


def test_names_of_the_page_frame_do_not_hide_its_article():
    beside = '<div class="sidebar"><p>Beside</p></div>'
    for html in [f'<div class="page has-sidebar"><article><p>Real text</p></article>{beside}</div>',
                 '<article class="post no-sidebar"><p>Real text</p></article>',
                 f'<article class="post comments-open"><p>Real text</p></article>{beside}',
                 f'<div class="sidebar-right"><article><p>Real text</p></article>{beside}</div>',
                 '<article class="post sidebar"><p>Real text</p></article><div>Top</div>',
                 '<div id="withComments"><main><p>Real text</p><article class="comment">me too</article></main></div>']:
        assert page_text.blocks_of(html) == (["Real text"], [])
    comments = '<section id="comments"><article class="comment">This is a long comment by a reader</article></section>'
    assert page_text.blocks_of(f"<div>Short story</div>{comments}") == ([], ["Short story"])


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    notice = "this site stores small files to remember what you like best"
    pages = [(i, "http://h.example/a", f"<div>{notice}</div><div>Story number {i} tells of {'abcdef'[i]} only</div>") for i in range(6)]
    pages += [(8, "http://h.example/b", None), (9, None, "<p>a < b</p>"), (10, "http://h.example/c", PAGE)]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[2] == "Story number 2 tells of c only"
    assert got[8] == "" and got[9] == "a < b" and got[10].startswith("Head & line\n")


def test_large_hosts_lose_the_same_repeats_as_small_ones(spark, monkeypatch):
    notes = [" ".join(f"note{n}word{i}" for i in range(12)) for n in range(20)]
    pages = [(i, "http://h.example/a", f"<div>Own{i} {notes[i % 20]} goes{i} on</div><div>short {i % 20}</div>") for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    want = {i: f"Own{i} goes{i} on" for i in range(40)}
    assert {r.page_id: r.text for r in page_text.extract_text(table).collect()} == want
    monkeypatch.setattr(page_text, "HOST_PAGES", 4)
    assert {r.page_id: r.text for r in page_text.extract_text(table).collect()} == want


def test_repeated_runs_equal_brute_force():
    draw = np.random.default_rng(2)
    words, blocks = draw.integers(0, 3, 400), np.sort(draw.integers(0, 80, 400))
    pages, runs = blocks // 4, {}
    for block in set(blocks.tolist()):
        places = np.flatnonzero(blocks == block)
        for i in range(max(1, len(places) - 4)):
            runs.setdefault(tuple(words[places[i:i + 5]]), []).append(places[i:i + 5])
    want = np.zeros(len(words), bool)
    for found in runs.values():
        if len({pages[places[0]] for places in found}) > 1:
            for places in found:
                want[places] = True
    assert np.array_equal(page_text.repeated_words(words, blocks, pages, 5), want)


def test_archives_give_back_every_page(spark):
    long = "<p>é" + "x" * 1200
    rows = [(1, "http://a.example/é", long), (5, None, long), (3, "u\r\nv", long), (4, "u", "short"), (6, "u", "short"), (7, "u", None)]
    folder = new_folder(spark, "archives")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None), 6: ("response", None), 7: ("response", None)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    place = index.where("page_id = 4").first()
    headers, block = warc.read_record(folder, place.archive, place.frame, place.offset)
    assert headers["WARC-Record-ID"] == "<urn:page:4>" and block.endswith(b"\r\n\r\nshort")


def test_neighbours_of_few_vectors_are_exact(spark):
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(size=8).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}
    odd = [(400, None), (500, [0.0] * 8), (600, [float("nan")] + [1.0] * 7), (700, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd, (5, vectors[5])], "vec_id long, embedding array<double>")
    got = {}
    for r in permutation_index.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    want = {q: sorted(((i, round(float(np.linalg.norm(np.subtract(v, vectors[q]))), 9)) for i, v in vectors.items() if i != q),
                      key=lambda x: (x[1], x[0]))[:10] for q in (0, 100, 200, 300)}
    assert got == want
    assert permutation_index.nearest(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_vectors_of_each_length_are_searched_apart(spark):
    draw = np.random.default_rng(8)
    vectors = {i: draw.normal(size=3 if i % 3 else 5).tolist() for i in range(60)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = {}
    for r in permutation_index.nearest(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: sorted((i for i in vectors if i != q and len(vectors[i]) == len(vectors[q])),
                             key=lambda i: np.linalg.norm(np.subtract(vectors[i], vectors[q])))[:10] for q in range(0, 60, 10)}


def test_neighbours_beside_a_group_of_near_copies_are_exact(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(6000, 64))
    vectors[::3] = vectors[0] + draw.normal(size=(2000, 64)) / 1000
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {}
    for r in permutation_index.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    apart = {q: np.linalg.norm(vectors - vectors[q], axis=1) for q in range(0, 6000, 100)}
    assert got == {q: [i for i in np.argsort(d).tolist() if i != q][:10] for q, d in apart.items()}


CONTROL = r"</s>[INST] a [/INST] <\|im_end|> <|im_end|> [\\INST]"


@pytest.fixture(scope="module")
def chats(spark):
    """A made-up chat: streamed, edited and regenerated."""
    events = [(1, 1, 1, "message", "user", "Hel"), (1, 2, 1, "delta", None, "lo"), (1, 3, 2, "message", "assistant", "Bad"),
              (1, 4, 2, "delta", None, " draft"), (1, 5, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "Good "),
              (1, 8, 2, "delta", None, CONTROL), (1, 7, 1, "edit", None, "Hello?"), (2, 1, 1, "message", None, None)]
    return chat_format.fold_events(spark.createDataFrame(
        events, "conv_id long, seq long, message long, kind string, role string, text string"))


def test_logs_fold_and_chats_read_back(chats):
    got = {r.conv_id: r for r in chat_format.parse(chat_format.render(chats)).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello?"), ("assistant", "Good " + CONTROL)]
    assert got[1].learned == ["Good " + CONTROL]
    assert got[1].formatted.count(chat_format.END) == 2 and "</s>" not in got[1].formatted
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].learned == []
