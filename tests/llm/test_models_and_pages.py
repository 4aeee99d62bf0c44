"""The toxicity network, vector links, page texts and the pipeline."""

import random

import numpy as np
import pytest

from lumenstat.llm import html_text, toxicity, vector_dedup
from lumenstat.llm.common import connected_components, likely


def test_network_gradients():
    draw = np.random.default_rng(3)
    texts = [b"one two three", b"four five one two"]
    tokens = toxicity.Tokens(texts)
    net = toxicity.Network(toxicity.Vocabulary([(tokens.hashes, tokens.owner)], 1), toxicity.Vocabulary([(tokens.grams, tokens.grams)], 1))
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, there, label = draw.normal(size=(4, 3, toxicity.INPUT)), np.ones((4, 3), bool), np.array([1.0, 0.0, 1.0])

    def loss():
        logits = net.forward(x, there)
        return np.mean(np.log1p(np.exp(logits)) - label * logits)

    grad, by_x = net.gradients(x, there, label)
    for name, at in [("fx", (1, 3)), ("bgate", (2, 5)), ("fnew", (0, 4)), ("attend", (3,)), ("out", (9,)), ("b0", (20,))]:
        net.weights[name][at] += 1e-4
        up = loss()
        net.weights[name][at] -= 2e-4
        slope = (up - loss()) / 2e-4
        net.weights[name][at] += 1e-4
        assert slope == pytest.approx(grad[name][at], rel=2e-2, abs=2e-5), name
    assert np.isfinite(by_x).all()


def test_network_finds_planted_words():
    """Made-up labels: a text is toxic when it holds a word with a certain stem."""
    draw = random.Random(4)

    def text(bad):
        words = ["".join(draw.choice(["ta", "ri", "mo", "le"]) for _ in range(draw.randrange(1, 5))) for _ in range(draw.randrange(20, 150))]
        if bad:
            words[draw.randrange(len(words))] = "Zworg" + draw.choice(["ta", "ri", "mo", "le"])
        return " ".join(words).encode()

    labels = np.array([i % 2 == 0 for i in range(500)])
    net = toxicity.train([text(y) for y in labels[:300]], labels[:300], steps=120)
    scores = net.scores([text(y) for y in labels[300:]])
    assert ((scores >= toxicity.LIMIT) == labels[300:]).mean() >= 0.9
    assert net.scores([b"", b" \n"]).tolist() == [0, 0]


def test_windows_cover_every_word():
    tokens = toxicity.Tokens([b"a " * n for n in (0, 1, 31, 32, 33, 48, 49, 500)])
    starts, text = toxicity.windows(tokens)
    for i, n in enumerate(np.diff(tokens.bounds)):
        own = starts[text == i] - tokens.bounds[i]
        assert set(range(n)) == {w for s in own for w in range(s, min(n, s + toxicity.WINDOW))}


def test_vector_links(spark, stage_for):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + draw.normal(size=6) * 0.12).tolist(), i % 3) for i in range(240)]
    rows += [(i, rows[0][1], 0) for i in range(240, 260)]                     # exact copies
    rows += [(260, None, 0), (261, [0.0] * 6, 0), (262, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (263, [float("nan")] * 6, 0),
             (264, [float("inf")] + [1.0] * 5, 0), (265, rows[0][1], None), (266, [], 0), (267, [1.0, 2.0], 0), (268, [2.0, 4.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    small, vector_dedup.BLOCK = vector_dedup.BLOCK, 20
    try:
        found = {r.vec_id: r for r in vector_dedup.near_vectors(df, stage_for()).collect()}
    finally:
        vector_dedup.BLOCK = small
    good = {i: np.array(v, "f4").astype("f8") for i, v, label in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    label = {i: x for i, _, x in rows}
    links = {i: [j for j, b in good.items() if i != j and i in good and len(b) == len(good[i]) and label[i] == label[j]
                 and good[i] @ b / np.linalg.norm(good[i]) / np.linalg.norm(b) >= 0.98] for i in label}
    least = {i: i for i in label}
    for _ in range(20):
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in label}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(links[i]), least[i], least[i] == i) for i in label}


def test_components_of_a_long_path(spark, stage_for):
    order = list(range(60))
    random.Random(6).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (100, 101)], "a long, b long")
    assert {(r.id, r.component_id) for r in connected_components(stage_for(), edges).collect()} == {
        *((i, 0) for i in range(60)), (100, 100), (101, 100)}


def test_likely_rows_hold_every_id(spark):
    df = spark.range(2000).withColumnRenamed("id", "doc_id")
    kept = likely(df, df.where("doc_id % 7 = 0"))
    assert kept.where("doc_id % 7 = 0").count() == 286 and kept.count() < 330


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><p>Site name and the slogan of the site</p></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<div class="cookie-notice">We use cookies and that is the notice of it.</div>%s
<section id=comments><p>A reader said that this is the best of all the articles.</p></section><footer>&copy; the site</footer>"""


@pytest.mark.parametrize("body, text", [
    ("<article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree\n four<p>Yes.</p><aside>Not this</aside></article>", "A & B\n\nOne two three four\n\nYes."),
    ("<div><h2>Short</h2><p>It is the text of a page that has no article element, and it is long enough to be one of the decided.</p>"
     "<p>End.</p></div>", "Short\n\nIt is the text of a page that has no article element, and it is long enough to be one of the decided.\n\nEnd."),
    ("", ""),
])
def test_main_text(body, text):
    assert html_text.main_text(PAGE % body) == text


@pytest.mark.parametrize("part", [
    '<a class="share" href=/s>Share</a>', '<span class="ad">Buy <span>this</span> now</span>', '<img class="ad" src=x>',
    '<a id="comments"/>', '<a class="promo" href=/p><div><p>Buy</p><p>now</p></div></a>'])
def test_text_goes_on_after_a_marked_part_of_a_line(part):
    page = PAGE % f"<article>{part}<p>One.</p><div>{part}<p>Two.</p><p>Three.</p></div></article>"
    assert html_text.main_text(page) == "One.\n\nTwo.\n\nThree."
    if "<div>" not in part:
        assert html_text.main_text(PAGE % f"<article><p>One {part} line.<p>Two.</article>") == "One line.\n\nTwo."
    assert html_text.main_text(PAGE % "<article><p>One. <span class=ad>Buy<p>Two.</article>") == "One.\n\nTwo."


@pytest.mark.parametrize("head", ["<head>%s</head><body>", "<head>%s<body>", "<head>%s", "%s"])
def test_tags_of_the_head_may_be_left_out(head):
    head %= "<meta charset=utf-8><title>T</title><style>p{}</style><link rel=icon href=i>"
    assert html_text.main_text(f"<!doctype html><html>{head}<article><p>One.<p>Two.</article>") == "One.\n\nTwo."


@pytest.mark.parametrize("tag", ["html", "body", "main", "article", "div"])
@pytest.mark.parametrize("name", ["has-sidebar", "post no-sidebar", "with_comments"])
def test_names_of_what_a_page_has_hide_no_text(tag, name):
    page = f'<{tag} class="{name}"><main><p>One.<p>Two.</main><div class="sidebar"><p>Not this.</div></{tag}>'
    assert html_text.main_text(page) == "One.\n\nTwo."
    if tag != "div":
        assert html_text.main_text(page.replace(name, "right-sidebar comments")) == "One.\n\nTwo."


@pytest.mark.parametrize("long", [
    "Сегодня утром в городе открылась новая библиотека, где собраны книги на многих языках мира.",
    "Dziś rano otwarto nową bibliotekę miejską, gdzie zebrano książki napisane wieloma językami świata.",
    "今天早上城里新开了一家图书馆，" * 6,
    "def area(width, height): return width * height; print(area(3, 4), area(5, 6), area(7, 8))",
    "Berlin 3677472 891.1 Hamburg 1906411 755.1 München 1512491 310.7 Köln 1084831 405.0"])
def test_long_blocks_of_any_language_are_text(long):
    assert html_text.main_text(PAGE % f"<div><h1>1</h1><p>{long}</p><pre>{long}</pre></div>") == f"1\n\n{long}\n\n{long}"


def test_link_lists_in_an_article():
    page = PAGE % ("<article><h1><a href=/1>Title</a></h1><p>One.</p><ul><li><a href=/2>Next</a><li><a href=/3>Last one</a> (3)</ul>"
                   "<ul><li><a href=/4>Two</a><li><a href=/5>Three</a> is told at some length.</ul><ol><li><a href=/6>Four</a></ol></article>")
    assert html_text.main_text(page) == "Title\n\nOne.\n\nTwo\n\nThree is told at some length.\n\nFour"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<article>cut of&#x2014;f <b"), (4, "u", "<p"), (5, "u", "<<>><a b='")],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {1: "", 2: "", 3: "cut of—f", 4: "", 5: ""}


def test_pipeline_on_odd_documents(spark, odd_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[1:4]:
        after = step(spark, docs, odd_dir)
        assert after.columns == docs.columns
        assert after.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0, name
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    # The result alone gives the sequences: every piece brings the ids for its place.
    assert packed.count() > 0
    assert packed.where("ids is null or length(ids) <> 4 * length or crc32(ids) <> ids_crc32").count() == 0


LONG = "This is the text of the page, and it is long enough to stand alone without any other hint at all."


@pytest.mark.parametrize("page,expected", [
    (f"<body><form id=f><nav>Menu of it</nav><main><p>{LONG}</p></main></form>", LONG),
    (f"<div class='sidebar-right'><main><p>{LONG}</p></main><footer>{LONG}</footer></div>", LONG),
    (f"<div class='related'><article>{LONG} Teaser.</article></div><article><p>{LONG}</p></article>", LONG),
    (f"<article><h2 id='related-work'>Related work</h2><p>{LONG}</p><h2 id=social-history>A history</h2></article>", f"Related work\n\n{LONG}\n\nA history"),
    (f"<article><p>{LONG} So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p></article>", f"{LONG} So x=1."),
    (f"<div id='header'><p>{LONG} Slogan.</p></div><div><p>{LONG}</p></div><ol class='commentlist'><li>{LONG} Said a reader.</ol>", LONG),
    (f"<article><div class='entry-header'>Title</div><p>{LONG}</p></article>", f"Title\n\n{LONG}"),
    ("<div>Home page</div><div>It was the end of the day and of the week for us.</div><ul><li><a href=x>Other</a></ul>", "Home page\n\nIt was the end of the day and of the week for us."),
])
def test_wrapped_and_named_parts(page, expected):
    """Made-up pages whose markup is easily misread."""
    assert html_text.main_text(page) == expected
