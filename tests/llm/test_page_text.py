"""Pages here are made up for the tests."""
from groundwork.llm import page_text as H

FRAME = ("<html><head><title>T</title><style>p{ }</style><script>var a='</p>';</script></head><body>"
         "<nav><a href='/'>Home</a></nav><div>All rights of this site are reserved for ever</div>{}"
         "<footer>&copy; x</footer></body></html>")


def _texts(spark, rows, schema="page_id long, url string, html string"):
    out = H.extract_text(spark.createDataFrame(rows, schema)).collect()
    assert all(r.n_chars == len(r.text) for r in out)
    return {r.page_id: r.text for r in out}


def test_article_markup(spark):
    page = FRAME.replace("{}", "<div class='top ad'>Buy</div><article><h1>A &amp; B</h1><p>x<b>y</b>\n z<br>"
                        "<p>q<form>in</form><div id=comments><p>me too</div> end &lt;p&gt;</article>")
    rows = [(1, "http://a.b/1", page), (2, "http://a.b/2", page), (3, None, None), (4, "u", ""),
            (5, "http://a.b/3", "<article>open <i>end"), (6, "http://a.b/3", "plain text")]
    assert _texts(spark, rows) == {1: "A & B xy z q end <p>", 2: "A & B xy z q end <p>", 3: "", 4: "",
                                   5: "open end", 6: "plain text"}
    assert _texts(spark, []) == {}


def test_repeated_runs_go_where_no_markup_tells(spark):
    own = [f"<div>page{i} says thing{i} and more{i} on topic{i}</div>" for i in range(3)]
    rows = [(i, f"http://h.x/{i}", FRAME.replace("{}", t), "z") for i, t in enumerate(own)]
    rows.append((9, "http://other.x/", FRAME.replace("{}", own[0]), "z"))
    out = _texts(spark, rows, "page_id long, url string, html string, text string")
    assert [out[i] for i in range(3)] == [f"page{i} says thing{i} and more{i} on topic{i}"
                                          for i in range(3)]
    assert out[9].startswith("All rights")


def test_copies_and_quoted_passages_keep_their_text(spark):
    quote = "a passage of many words that some pages of the host quote in full length"
    own = [" ".join(f"word{i}x{k}" for k in range(12)) for i in range(40)]
    texts = [own[0], own[0], f"{own[1]} {quote}", f"{own[2]} {quote}", f"{quote} {own[3]}", *own[4:]]
    out = _texts(spark, [(i, f"http://h.x/{i}", FRAME.replace("{}", f"<div>{t}</div>"))
                         for i, t in enumerate(texts)])
    assert out == dict(enumerate(texts))
    copies = [(i, f"http://copy.x/{i}", f"<p>{own[5]}</p>") for i in range(4)]
    assert set(_texts(spark, copies).values()) == {own[5]}


def test_names_that_only_mention_other_parts_of_the_page():
    page = ('<html class="no-sidebar"><div class="has-comments"><article class="post comments">text'
            '<div class="share">me</div><div id="comment-list">me too</div></article></div></html>')
    assert H.page_parts(page) == ("text", "")


def test_end_tags_left_out():
    assert H.page_parts('<article><p class="notice">Promo<p>one</p><p>two</p></article>') == ("one two", "")
    assert H.page_parts("<main><ul><li class=ad>buy<li>a<ul><li>b</ul>c<li>d</ul></main>") == ("a b c d", "")
    assert H.page_parts("<main><table><tr><td class=ad>x<td>y<tr><th>z</table>t</main>") == ("y z t", "")
    assert H.page_parts("<main><p class=ad>a <b>bold</b> c<div>text</div></main>") == ("text", "")


def test_text_beside_a_teaser_article():
    page = "<body><article>card</article><div id='content'><p>real text</div><div>frame</div></body>"
    assert H.page_parts(page) == ("card real text", "frame")


def test_parts_of_names():
    left_out = ["ad-container", "user-comments", "comment-thread", "cookie-bar", "sidebar-right", "top ad"]
    kept = ["has-comments", "no-sidebar", "with-ads", "entry-header", "shadow", "address", "search-results"]
    for name in left_out + kept:
        text = H.page_parts(f'<article>a<div class="{name}">b</div></article>')[0]
        assert text == ("a" if name in left_out else "a b"), name
    assert H.page_parts('<article class="comment">a<article class="comment">b</article></article>')[0] == "a"
