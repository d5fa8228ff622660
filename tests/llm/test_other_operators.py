"""Chat transcripts, vector search and page texts on small made-up rows."""

import numpy as np

from candela.llm import ann, chat, pages


def test_transcripts_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "a\\<|user|>\n\\\\", "", "<\\|x|> </s>\n"]
    rows = [(1, m, 1, "delta", "assistant" if m % 2 else "user", t) for m, t in enumerate(texts)]
    rows += [(2, 0, 1, "delta", "user", "dra"), (2, 0, 2, "edit", "user", "fin"), (2, 0, 3, "delta", "user", "al")]
    rows += [(2, 1, 1, "delta", "assistant", "no"), (2, 1, 2, "regenerate", "assistant", None), (2, 1, 3, "delta", "assistant", "yes")]
    events = spark.createDataFrame(rows, "conv_id long, message int, seq int, kind string, role string, text string")
    folded = {(r.conv_id, r.message): r.text for r in chat.fold_events(events).collect()}
    assert folded[2, 0] == "final" and folded[2, 1] == "yes"
    back = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.unescape(chat.escape("t")).alias("u"))
    assert all(r.t == r.u for r in back.collect())
    found = {r.conv_id: r for r in chat.formatted_conversations(events).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (4, len(texts[1] + texts[3]))
    assert (found[2].n_turns, found[2].loss_chars) == (2, 3)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    vectors[1000:2000] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (None, [1.0] * 16)]
    found = {}
    for r in ann.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores.round(13)))[:5]
        hits += len(set(best) & set(found[query].values()))
    assert len(found) == 60 and hits / 300 >= 0.9
    assert list(found[1500][r] for r in range(1, 6)) == [1000, 1001, 1002, 1003, 1004]


def test_page_texts(spark):
    rows = [
        (i, f"https://a.example.com/{i}", f"<body><div><p>Site notice everywhere</p></div><div><h2>T{i}</h2><p>Body &amp; <b>so</b>ul {i}<p>end</div>")
        for i in range(8)
    ]
    rows += [
        (20, "http://b.example.com", "<nav>m</nav><article><h1>Title</h1><p>One<br>two</p><aside>ad</aside></article><footer>f</footer>"),
        (21, None, None),
        (22, "not a url", "<p>x<script>if(a<b){}</script>"),
    ]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "T3 Body & soul 3 end"
    assert (found[20], found[21], found[22]) == ("Title One two", "", "x")


def _text(page: str, template: frozenset = frozenset()) -> str:
    root = pages.parse(page)
    pages.hash_subtrees(root)
    return pages.main_text(root, template)


def test_only_whole_names_mark_furniture():
    page = (
        '<body class="has-sidebar"><article class="post comments-open" id=share><h2 id="related-work">Related work</h2>'
        '<h2 id="share">Prices</h2><p data-id="menu" title="class = ad">Text</p><div class="box AD">Buy</div></article></body>'
    )
    assert _text(page) == "Related work Prices Text"


def test_text_outside_a_marked_article_is_kept():
    page = (
        "<header>Site</header><div><h1>Title</h1><p>The main text.</p></div><article><header>Card</header>Teaser</article>"
        "<div><ul><li>Latest posts</ul></div><footer>f</footer>"
    )
    assert _text(page) == "Title The main text. Card Teaser Latest posts"
    posts = pages.hash_subtrees(pages.parse("<ul><li>Latest posts</ul>"))
    assert _text(page, frozenset(posts)) == "Title The main text. Card Teaser"


def test_templates_of_one_section_and_copied_articles(spark):
    # Made-up site: 6 of 40 pages have a section's menu, and one article stands under 6 addresses with changing ads.
    menu = "<div><p>Section menu</p></div>"
    rows = [(i, f"https://c.example.com/{i}", f"<body>{menu if i < 6 else ''}<p>Text {i}</p>") for i in range(40)]
    rows += [(i, f"https://c.example.com/{i}", f"<div class=ad>Ad {i}</div><div><p>Copied article</p></div>") for i in range(50, 56)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text {i}" if i < 40 else "Copied article" for i, _, _ in rows}


def test_stray_quotes_stay_inside_their_tag():
    assert _text('<p title="5" tall">Text</p><p class=x"y>more</p><a href="a>b" >link</a><p id="open>end') == "Text more link end"
    assert _text("<p a = 'x > y'>1 < 2 &lt;p&gt;</p><br/><img alt=>after") == "1 < 2 <p> after"


def test_compound_names_of_page_parts():
    page = (
        '<div class="comment-list"><p>Nice!</p></div><footer>f</footer><div class="site-footer">Imprint</div>'
        '<div class="comments-open has-sidebar">Text</div><div id="main-content">More</div><div class="share_bar">Share</div>'
    )
    assert _text(page) == "Text More"


def test_recurring_lists_inside_articles_stay(spark):
    # Made-up site: a poll's answers recur in its articles, a box of links outside them.
    answers, box = "<ul><li>Yes<li>No</ul>", "<div><ul><li>Other site</ul></div>"
    rows = [(i, f"https://d.example.com/{i}", f"{box}<article><p>Question {i}</p>{answers}</article>") for i in range(9)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Question {i} Yes No" for i in range(9)}
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_far_off_groups_get_all_neighbours(spark):
    # A group of four far from all others needs neighbours from further leaves.
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(840, 8)) * 0.1 + 1, rng.normal(size=(4, 8)) * 0.01 - 1])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors[::-1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(table, every=1).groupBy("query_id").count().collect()
    assert len(found) == 844 and {r["count"] for r in found} == {5}
    few = {r["rank"] for r in ann.nearest_neighbours(table.where("vec_id < 3"), every=1).collect()}
    assert few == {1, 2}
    assert ann.nearest_neighbours(table.limit(0)).count() == 0
