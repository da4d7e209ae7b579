"""Small hand-made pages with the text a reader would call the article."""

from sociolab.llm.pages import extract_text, main_text, parse_page

ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li>Menu</ul></nav><div class="ad">Buy</div><article><h1>Fish &amp; chips</h1><p><b>Bold</b>er  text<br>next
<p>Second&nbsp;one &lt;3<div class="comments"><p>I disagree</p></div><form>Mail?</form></p></article><footer>&copy; us</footer>"""


def test_article_text():
    assert main_text(parse_page(ARTICLE)) == "Fish & chips Bolder text next Second one <3"
    assert main_text(parse_page("")) == ""
    assert main_text(parse_page("plain & simple")) == "plain & simple"
    assert main_text(parse_page("<div>" * 3000 + "deep")) == "deep"
    assert main_text(parse_page("<p>a<script>x<!-- </script>b<!-- c --><p>d")) == "ab d"
    assert main_text(parse_page("<article><p>cut off <b>her")) == "cut off her"


def test_site_templates_go(spark):
    def page(i, site):
        return f"<body><div><span>{site} top</span></div><div><p>Story {i} is told here at some length</p></div><div>{site} bottom</div>"

    rows = [(i, f"http://a.example.com/{i}", page(i, "A"), "x") for i in range(8)]
    rows += [(100 + i, f"https://B.example.com:80/{i}", page(i, "B"), "x") for i in range(2)]
    rows += [(200, None, None, "x"), (201, "bad", "", "x"), (202, "http://a.example.com/a", ARTICLE, None), (0, *rows[0][1:])]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(frame).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["page_id"]
        want = (f"Story {i} is told here at some length" if i < 100 else f"B top Story {i - 100} is told here at some length B bottom"
                if i < 200 else "Fish & chips Bolder text next Second one <3" if i == 202 else "")
        assert r["text"] == want and r["n_chars"] == len(want)
    assert extract_text(frame.limit(0)).count() == 0


def test_names_and_forms_around_the_article_keep_it():
    story = "<p>The whole story is told here, from its beginning to its end.</p>"
    told = "The whole story is told here, from its beginning to its end."
    for page in (f'<body class="has-sidebar">{story}', f'<body class="sidebar">{story}', f"<body><form>{story}<nav>Menu</nav></form>",
                 f'<article class="post has-comments">{story}</article>', f'<main id="comments">{story}</main>',
                 f'<div class="widget">{story}</div><div class="ad">Buy</div>', f'<div class="no-ads">{story}</div>',
                 f'{story}<div class="big comments">{"<p>I disagree with all of it</p>" * 9}</div>'):
        assert main_text(parse_page(page)) == told
    advert = '<div class="ad">An advert that is longer than the article</div>'
    assert main_text(parse_page(f"{advert}<article>Short news</article>")) == "Short news"
    assert main_text(parse_page(f'<article>{story}</article><div class="sidebar">{"<p>Other news of today</p>" * 9}</div>')) == told


def test_long_comment_threads_go():
    story = "A short story of forty-nine characters, no more."
    comments = "".join(f"<p>Comment {i}: I have a lot to say about this matter</p>" for i in range(400))
    for name in ("comment-section", "comments", "comments_area", "comment-list", "disqus_thread"):
        thread = f'<section class="{name}">{comments}</section>'
        for page in (f"<article><p>{story}</p>{thread}</article>", f"<article><p>{story}</p></article>{thread}", f"<main><p>{story}</p>{thread}</main>",
                     f"<div><p>{story}</p></div>{thread}"):
            assert main_text(parse_page(page)) == story
    posts = "".join(f'<article class="comment"><p>Comment {i} is an article element</p></article>' for i in range(50))
    assert main_text(parse_page(f'<article class="post comments-open"><p>{story}</p></article>{posts}')) == story


def test_pages_without_an_article_are_empty():
    for page in ('<div class="cookie-banner">We use cookies on this site. <button>Accept</button></div>', '<div class="comment"><p>One of many posts</p></div>' * 3,
                 '<div class="menu"><a>News</a> <a>Sport</a></div><div id="footer">All rights reserved</div>', '<div class="ad">Buy this now</div>'):
        assert main_text(parse_page(page)) == ""
    # a whole page put inside a notice is still there
    assert main_text(parse_page('<div class="consent"><p>Accept?</p><article>The story is here, all of it</article></div>')) == "The story is here, all of it"


def test_story_beside_teasers_marked_as_articles():
    story = "The whole story is told here, from its beginning to its very end."
    teasers = "".join(f"<article><p>Teaser {i}</p></article>" for i in range(3))
    assert main_text(parse_page(f"<div><p>{story}</p></div>{teasers}")) == f"{story} Teaser 0 Teaser 1 Teaser 2"
    assert main_text(parse_page(f"<p>Aside</p><main><p>{story}</p>{teasers}</main>")) == f"{story} Teaser 0 Teaser 1 Teaser 2"


def test_template_within_articles(spark):
    notice = "Read more stories like this one in our weekly letter."
    copied = [f"Part {k} of an article that many pages publish in full." for k in range(6)]

    def page(i):
        own = f"Story {i} is told here with <b>all</b> of its many details, " * 4
        return f"<body><article><h2>Facts</h2><p>{own}</p><div>{notice}</div></article><article><p>Most read: our guide to the city</p></article>"

    rows = [(i, f"http://a.example.com/{i}", page(i)) for i in range(12)]
    rows += [(100 + i, f"http://a.example.com/c{i}", f"<article>{''.join(f'<p>{c}</p>' for c in copied)}<p>{i}</p></article>") for i in range(6)]
    for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        i = r["page_id"]
        own = " ".join([f"Story {i} is told here with all of its many details,"] * 4)
        assert r["text"] == (f"Facts {own}" if i < 100 else f"{' '.join(copied)} {i - 100}")


def test_menu_of_one_section_of_a_large_host(spark):
    menu = "<div>Scores Tables Fixtures Transfers Players Clubs</div>"
    rows = [(i, "http://a.example.com/x", f"<body>{menu if i < 1050 else ''}<p>Story {i} is told here at some length, with all its details and more</p>")
            for i in range(11_000)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id < 1100").collect()
    assert {r["text"] for r in got} == {f"Story {i} is told here at some length, with all its details and more" for i in range(1100)}
