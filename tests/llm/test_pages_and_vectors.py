"""Page text on held-out pages, and nearest vectors against brute force."""

import numpy as np
import pytest

from threadscope.llm import html_text, nearest_vectors


def test_blocks_of_held_out_pages(field):
    right = total = 0
    for page in html_text.labelled_pages(60, seed=77):
        chain = html_text.leaf_blocks(page)
        right += sum(a == b[2] for a, b in zip(field.decode(chain), chain))
        total += len(chain)
    assert right / total > 0.98


def test_main_text_of_odd_pages(spark):
    # Pages made up for the test.
    page = (
        "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>First  <b>bold</b>\nline.<br>More text here, as it goes on.<p>Second<script>no()</script></article>"
        "<div class='comments'><p>Nice!</p></div><footer>&copy; me</footer>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav>only menu</nav>"), (1, "u", page)]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = "A & B\n\nFirst bold line. More text here, as it goes on.\n\nSecond"
    assert sorted((r.page_id, r.text) for r in got) == [(1, want), (1, want), (2, ""), (3, ""), (4, "")]


# Pages made up for the test, in layouts of common site builders; none names its article in a telling way.
MENU = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>Contact</a></li></ul>"
LONG = "The river rose again in the night, and by morning the lower fields were under water. Farmers moved their cattle uphill."
PARTS = ["Flood in the valley", LONG, "It was late.", f"{LONG} {LONG}"]
ARTICLE = f"<h1>{PARTS[0]}</h1>" + "".join(f"<p>{p}</p>" for p in PARTS[1:])
LAYOUTS = {
    "grid": f"<div class='td-menu'>{MENU}</div><div class='td-pb-span8'>{ARTICLE}</div><footer><p>&copy; 2014 The Valley</p></footer>",
    "plain body": f"<body>{ARTICLE}</body>",
    "body with furniture": f"<body>{MENU}{ARTICLE}<div id=footer>All rights reserved</div></body>",
    "nested": f"<div id=wrap><div class=row><div class=col-9><div><div>{ARTICLE}</div></div></div><div class='col-3 sidebar'><h3>Latest</h3>{MENU}</div></div></div>",
    "table": f"<table><tr><td colspan=2><a href=/>Home</a> | <a href=/x>Map</a></td></tr><tr><td>{MENU}</td><td>{ARTICLE}</td></tr></table>",
    "only divs": "<div class=x>" + "".join(f"<div>{p}</div>" for p in PARTS) + "</div>",
    "text between tags": f"<nav>{MENU}</nav><div class=k><h1>{PARTS[0]}</h1>{LONG}<div>{PARTS[2]}</div>{PARTS[3]}</div>",
    "with remarks": f"<header><a href=/>The Valley</a></header><section class=zq>{ARTICLE}</section><ol class=commentlist><li><p>Stay safe, all of you!</p></li></ol>",
}


@pytest.fixture(scope="module")
def field():
    return html_text.BlockField(html_text.labelled_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_whole_article_whatever_the_layout(field, layout):
    assert field.main_text(LAYOUTS[layout]).split("\n\n") == PARTS


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK", 64)
    rng = np.random.default_rng(1)
    x = rng.standard_normal((500, 12)) + 6 * rng.integers(0, 3, (500, 1))
    x[100:130] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1100, [0.0] * 12), (1200, [float("nan")] * 12), (1300, [None] * 12), (1400, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors.nearest_vectors(table).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    assert sorted(got) == [0, 100, 200, 300, 400]
    for q, found in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        want = sorted((d, i) for i, d in enumerate(distance) if i != q)[:10]
        assert [found[k + 1] for k in range(10)] == want


def test_any_division_of_the_search_gives_the_same(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((600, 8)).astype(np.float32)
    x[::3] = x[0]
    table = spark.createDataFrame([(10 * i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    want = []
    for q in range(0, 600, 10):
        distance = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(1))
        want += [(10 * q, k + 1, 10 * i, d) for k, (d, i) in enumerate(sorted((d, i) for i, d in enumerate(distance) if i != q)[:10])]
    for block, tile, queries in ((32, 4, 8), (512, 64, 1000)):
        for name, value in {"BLOCK": block, "TILE": tile, "TASK_QUERIES": queries, "PAIRS": 50}.items():
            monkeypatch.setattr(nearest_vectors, name, value)
        assert sorted(map(tuple, nearest_vectors.nearest_vectors(table).collect())) == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest_vectors.nearest_vectors(table).collect()] == [(0, 1)]
    assert nearest_vectors.nearest_vectors(table.limit(0)).count() == 0
