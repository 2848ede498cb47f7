from pyspark.sql import functions as F

from tests.llm.rows import prose
from webstrata.llm.main_text import extract_main_text, main_text

A, B = prose(1, 60), prose(2, 60)
FURNITURE = '<ul class="menu"><li><a href="/">Home</a><li><a href="/a">All news</a></ul>'


def test_article_without_the_rest_of_the_page():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{ color: red }}</style></head><body>
      <header>Daily Site</header><nav>{FURNITURE}</nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>A   title &amp; more</h1><p>{A}</p><script>var x = "</p>";</script>
      <p>{B}<br>last&nbsp;line</p><aside>Read also</aside></article>
      <section id="comments"><p>{prose(3, 80)}</p></section>
      <form><label>Mail</label><input></form><footer>Imprint</footer></body></html>"""
    assert main_text(page) == f"A title & more\n{A}\n{B} last line"


def test_density_finds_the_text_of_unmarked_pages():
    links = "".join(f'<li><a href="/{i}">Link number {i}</a></li>' for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><div><p>{A}<p>{B}</div></div><div><a href=x>Next</a></div>"
    assert main_text(page) == f"{A}\n{B}"


def test_article_elements_do_not_decide():
    story = f"<p>{A}</p><p>{B}</p>"
    assert main_text(f"<body><div>{story}</div><article><p>Read this too</p></article></body>") == f"{A}\n{B}"
    parts = [prose(i, 50) for i in range(10, 16)]
    split = "".join(f"<article><p>{a}</p><p>{b}</p></article>" for a, b in zip(parts[::2], parts[1::2]))
    assert main_text(f"<body><nav>{FURNITURE}</nav><div>{split}</div></body>") == "\n".join(parts)


def test_names_of_furniture_on_frames_of_the_text():
    story, text = f"<p>{A}</p><p>{B}</p>", f"{A}\n{B}"
    rest = '<div class="sidebar"><p>Short note</p></div>'
    for frame in ('article class="post category-social"', 'div class="content no-sidebar"', 'div class="elementor-widget"',
                  'div class="widget"', 'form action="/page.aspx"'):
        tag = frame.split()[0]
        assert main_text(f"<body><{frame}>{story}</{tag}>{rest}</body>") == text
    widgets = "".join(f'<div class="elementor-widget"><p>{x}</p></div>' for x in (A, B))
    assert main_text(f"<body><form><nav>{FURNITURE}</nav><article>{widgets}</article></form></body>") == text


def test_comments_and_adverts_longer_than_the_article():
    others = f'<div id="comments"><article class="comment-body"><p>{prose(4, 300)}</p></article></div><div class="ad">{prose(5, 200)}</div>'
    assert main_text(f"<body><article><p>{A}</p></article>{others}</body>") == A


def test_whole_articles():
    """Headlines, short closing paragraphs, short sections and formulas belong to the article."""
    body = f"<p>{A}</p><p>{B}</p>"
    more = f'<ul>{"".join(f"<li><a href=/{i}>More news {i}</a>" for i in range(5))}</ul>'
    assert main_text(f"<article><h1>Short title</h1><div>{body}</div></article>") == f"Short title\n{A}\n{B}"
    assert main_text(f"<article><div>{body}</div><p>The end.</p>{more}</article>") == f"{A}\n{B}\nThe end."
    assert main_text(f"<article><section><h2>One</h2>{body}</section><section><h2>Two</h2><p>Short.</p></section></article>") == f"One\n{A}\n{B}\nTwo\nShort."
    assert main_text(f"<div><h1>Title</h1><div>{body}</div><p>The end.</p></div>") == f"Title\n{A}\n{B}\nThe end."
    formula = '<math><mi>x</mi> <mo>=</mo> <mn>2</mn><annotation encoding="tex">x = 2</annotation></math>'
    assert main_text(f"<article>{body}<p>We have {formula} here</p></article>") == f"{A}\n{B}\nWe have x = 2 here"


def test_declarations_that_are_no_html():
    for odd in ("<![x y]>", "<![if !IE]>", "<![endif]>", "<![ ", "<!ELEMENT x>", "<![CDATA[y]]>", "<!>"):
        assert main_text(f"<article><p>{A}</p>{odd}</article>").startswith(A)


def test_odd_pages(spark):
    long_page = "<main>" + "".join(f"<p>{i} {A}</p>" for i in range(5000)) + "</main>"
    pages = {1: (None, ""), 2: ("", ""), 3: ("just text", "just text"), 4: ("<p>one<p>two", "one\ntwo"), 5: ("<div><nav>x</nav></div>", ""),
             6: (long_page, "\n".join(f"{i} {A}" for i in range(5000))), 7: ("<b>cut &lt; off<a hre", "cut < off")}
    frame = spark.createDataFrame([(k, *v) for k, v in pages.items()], "page_id long, html string, text string")
    found = {r.page_id: r.found for r in frame.select("page_id", extract_main_text(F.col("html")).alias("found")).collect()}
    assert found == {k: v[1] for k, v in pages.items()}
