from eventide.llm import extraction

# Pages made up for the test.
PAGE = (
    "<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href='/a'>Menu</a></li></ul></nav>"
    "<div class='ad'>Buy this thing today.</div><article><h1>Title {n}</h1><p>First &amp; <b>bo</b>ld   text.<br>Next line."
    "<p>Second paragraph, number {n}.</p></article><footer>&copy; All of it.</footer></body></html>"
)
HARD = (
    "<body><header><h1>The Site</h1></header><!-- <p>no</p> --><article><h1>A &lt; B</h1><p>One two three four.</p>"
    "<div class=\"advert\">Buy now.</div><form><label>Mail</label> <button>Send</button></form><script>var a='</p>';</script>"
    "<p>Last words here.</p><section id='comments'><p>I disagree with all of this.</p></section></article>"
    "<aside><p>Also read that other story.</p></aside></body>"
)


def test_articles_come_whole_and_alone(spark):
    rows = [(i, f"u{i}", PAGE.format(n=i), 1) for i in range(30)] + [(30, None, HARD, 1), (31, "u", None, 1), (32, "u", "", 1), (None, "u", "<", 1), (0, "u0", PAGE.format(n=0), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = extraction.extracted(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = found.collect()
    assert len(texts) == len(rows)
    by_id = {r.page_id: r for r in texts}
    for i in range(30):
        assert by_id[i].text == f"Title {i} First & bold text. Next line. Second paragraph, number {i}."
    assert by_id[30].text == "A < B One two three four. Last words here."
    assert by_id[31].text == by_id[32].text == "" and by_id[31].n_chars == 0
    assert all(r.n_chars == len(r.text) for r in texts)


def test_names_that_only_resemble_furniture_do_not_cost_text():
    model = extraction.trained([extraction.labels_by_markup(PAGE.format(n=i)) for i in range(30)])
    # Made up for the test.
    page = (
        "<body class='single tag-news'><div class='site-header'>The Site</div><article class='post tag-news comments-open'><h1 class='headline'>A drug</h1>"
        "<p>It helps.</p><h2 id='side-effects'>Side effects</h2><p>Few.</p><section id='related-work'><h2>Related work</h2><p>Others tried.</p></section>"
        "<div class='ad-slot'>Buy it.</div><div class='comment-list'><p>I disagree with it all.</p></div></article><div class='sidebar'><p>Also read this.</p></div></body>"
    )
    assert extraction.main_text(page, model) == "A drug It helps. Side effects Few. Related work Others tried."


def test_pages_without_semantic_elements():
    # Made up for the test.
    river = "The river rose by two metres in the night, and the town has closed its lower bridge until Friday at least."
    sand = "Volunteers carried sand to the school, where forty people spent the night on camp beds in the hall."
    wood = "Cut the old wood back to the ground in late winter, before the new buds have opened, and burn what you cut."
    hall = "The committee met on Monday and agreed to paint the hall, to mend the roof, and to ask for money from the county."
    pages = {
        f"<body><div id='top'><a href='/'>Home</a> <a href='/n'>News</a></div><div class='content'><h1>River rises</h1><p>{river}</p><p>Nobody was hurt.</p>"
        f"<p>{sand}</p></div><div class='footer'>&copy; The Paper</div></body>": f"River rises {river} Nobody was hurt. {sand}",
        f"<body><table><tr><td><a href='/a'>One</a><br><a href='/b'>Two</a></td><td><h2>How to prune</h2><p>{wood}</p><p>Water well.</p></td></tr></table></body>":
            f"How to prune {wood} Water well.",
        f"<body><div><div><div><h1>Notes</h1>{hall}<br>It meets again in May.</div></div><div class='sidebar'><a href='/x'>Also read this</a></div></div></body>":
            f"Notes {hall} It meets again in May.",
    }
    marked = [extraction.labels_by_markup(PAGE.format(n=i)) for i in range(30)]
    for model in (extraction.trained([]), extraction.trained(marked)):
        assert [extraction.main_text(page, model) for page in pages] == list(pages.values())


def test_marginals_equal_enumeration():
    import itertools
    import math

    blocks = [extraction.Block(p, "div", "") for p in (-1, 0, 0, 1, 1)]
    rows = [([i], [True, i % 2 == 0]) for i in range(5)]
    model = extraction.Model([0.3, -1.0, 0.7, 2.0, -0.4], 1.5, [0.4, 1.1], [0.0, -0.6])

    def chance(s):
        out = 1.0
        for i, b in enumerate(blocks):
            p = 1 / (1 + math.exp(-model.place[i] - (1.5 if i and s[b.parent] else 0)))
            out *= (p if s[i] else 1 - p) * math.exp(s[i] * (0.4 + (1.1 if i % 2 == 0 else -0.6)))
        return out

    weight = {s: chance(s) for s in itertools.product((0, 1), repeat=5)}
    exact = [math.log(sum(w for s, w in weight.items() if s[i]) / sum(w for s, w in weight.items() if not s[i])) for i in range(5)]
    assert all(abs(a - b) < 1e-9 for a, b in zip(exact, extraction.marginals(blocks, rows, model), strict=True))


def test_empty_table(spark):
    assert extraction.extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
