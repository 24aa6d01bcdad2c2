"""Text extracted from pages the test builds (all invented), with the article written in."""

import random

from pyspark.sql.functions import spark_partition_id

from tidewater.llm.html_text import extract_text, main_text, template_classes

FURNITURE = ("<nav><ul><li><a href='/x'>Menu {n}</a></li></ul></nav><!-- <p>no --><div class=\"ad top\">Buy {n}<div>now"
             "</div></div><script>var t = '</p>{n}';</script><form>Name <input></form>")


def page(n, article, wrap="<article>{}</article>"):
    return ("<!DOCTYPE html><html lang=en><head><title>T{n}</title><style>p{{}}</style></head><body>" + FURNITURE
            + wrap.format(article).replace("{", "{{").replace("}", "}}")
            + "<section id='comments'>I agree {n}</section><footer>&copy; {n}</footer>").format(n=n)


def test_articles_of_two_templates(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for n in range(40):
        paragraphs = [" ".join(rng.choices(["été", "a&b", "<tag>", "word"], k=rng.randint(3, 30))) for _ in range(rng.randint(1, 5))]
        escaped = [text.replace("&", "&amp;").replace("<", "&lt;") for text in paragraphs]
        article = f"<h1>Head {n}</h1>" + "".join(f"<p><b>{text[:5]}</b>{text[5:]} \n <br>" for text in escaped)
        wrap = "<article>{}</article>" if n % 2 else "<div class='main story'>{}<aside>See also</aside></div><div>x</div>"
        rows.append((n, f"http://h{n % 2}.com/{n}", page(n, article, wrap), "old"))
        want[n] = "\n".join([f"Head {n}", *(" ".join(text.split()) for text in paragraphs)])
    rows += [(100, None, None, None), (101, "http://h1.com/", "", None), (102, "none", "<p>only &eacute;</p>", None),
             (103, "http://h1.com/z", "<p>no article", None), (104, "http://h1.com/z", "<article>" + "long " * 50_000, None)]
    want |= {100: "", 101: "", 102: "only é", 103: "no article", 104: ("long " * 50_000).strip()}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(pages).collect()
    assert {row.page_id: row.text for row in got} == want and len(got) == len(rows)
    assert all(row.n_chars == len(row.text) for row in got)
    assert extract_text(pages.limit(0)).count() == 0


def test_nested_furniture_is_skipped_whole():
    text = "<article><p>a</p><div class=ad><div>x</div>y</div><ul><li>b</li><li>c</li></ul></article>z"
    assert main_text(text, "article") == "a\nb\nc"


def test_wrappers_and_headings_are_not_furniture():
    inner = "<article><h2 id=related>Related work</h2><p>Long text of the page</article>"
    want = "Related work\nLong text of the page"
    for name in ("content-sidebar-wrap", "main has-sidebar", "main sidebar"):
        assert main_text(f"<body><nav>Menu</nav><div class='{name}'>{inner}</div><div class=sidebar>x</div>", "article") == want
    text = "<form id=page><p>All the text there is</p></form><div class='ad top'>Buy</div>"
    assert main_text(text, None) == "All the text there is"


def test_skipped_elements_end_without_end_tags():
    assert main_text("<article><p class=notice>Hint<p>Main text<p>goes on</article>", "article") == "Main text\ngoes on"
    assert main_text("<article><ul><li class=ad>Buy<li>one<li>two</ul>end</article>", "article") == "one\ntwo\nend"
    assert main_text("<article><div><p class=notice>Hint</div>Main text</article>", "article") == "Main text"
    assert main_text("<article><p class=notice>Hint<li>Main text</article>", "article") == "Main text"
    assert main_text("<head><title>T</title><body><p>Main text", None) == "Main text"


def test_title_and_lead_outside_the_body_element(spark):
    body = "<div class=body>" + "<p>Long text of the page</p>" * 40 + "</div>"
    wraps = {"a.com": "<article><h1>Title</h1><p>Lead</p>{}</article>",
             "b.com": "<div class=story><header><h1>Title</h1></header><p>Lead</p><div class=share>Send</div>{}</div>",
             "c.com": "<article><h1>Title</h1><p>Lead</p><nav>Parts</nav>{}</article>",
             "d.com": "<h1>Title</h1><p>Lead</p>{}"}
    rows = [(f"http://{host}/{n}", f"<body><nav>Menu</nav>{wrap.format(body)}<div>More</div><footer>End</footer></body>")
            for host, wrap in wraps.items() for n in range(1 if host == "a.com" else 5)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {row.text for row in got} == {"\n".join(["Title", "Lead", *["Long text of the page"] * 40])}


def test_odd_pages_leave_the_host_its_articles(spark):
    around = "<body><header>Site</header><div class=links>Unmarked menu</div>{}<footer>End</footer></body>"
    text = "Long text of the page " * 20
    kinds = {"usual": f"<article><p>{text}</article>", "other": f"<div class=story><p>{text}</div>",
             "two": f"<article><p>{text}</article><article><p>{text}</article>", "none": f"<p>{text}"}
    counts = {"usual": 30, "other": 10, "two": 1, "none": 1}
    rows = [(kind, f"{start}{n}", around.format(kinds[kind])) for start in ("http://a.com/", "/no/host/")
            for kind, count in counts.items() for n in range(count)]
    got = extract_text(spark.createDataFrame(rows, "kind string, url string, html string")).collect()
    want = {"usual": text.strip(), "other": text.strip(), "two": f"{text.strip()}\n{text.strip()}",
            "none": f"Unmarked menu\n{text.strip()}"}
    assert len(got) == len(rows) and all(row.text == want[row.kind] for row in got)


def test_pages_of_one_host_are_dealt_over_tasks(spark):
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in held}
    try:
        for key, value in held.items():
            spark.conf.set(key, value)
        rows = [(n, "http://a.com/", f"<article>{n}</article>") for n in range(200)]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        got = extract_text(pages).withColumn("task", spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((row.page_id, row.text) for row in got) == [(n, str(n)) for n in range(200)]
    assert len({row.task for row in got}) > 1


def test_tags_with_equal_occurrence_vectors_are_one_class(spark):
    text = "Long text of the page " * 9
    rows = [(f"http://a.com/{n}", f"<body><div class=q>x</div><div class=r>y</div>{'<dl class=s>z</dl><table>u</table>' * (n % 3)}"
             f"<div class=story>{text}</div>") for n in range(12)]
    rows += [("http://a.com/odd", f"<body><div class=q>x</div><div class=q>x</div><section>{text}</section>")]
    classes = template_classes(spark.createDataFrame(rows, "url string, html string")).collect()
    found = {(row.layout[0], row.pages, row.frame, *sorted(tag.token for tag in row.tags)) for row in classes}
    assert found == {("div story", 12, True, "", "body", "div q", "div r", "div story"), ("div story", 8, False, "dl s", "table"),
                     ("section", 1, True, "", "body", "section"), ("section", 1, False, "div q")}


def test_layouts_without_telling_names(spark):
    text = "Long text of the page " * 20
    kinds = [f"<div class=a1><a href=/>Up</a></div><div class=x><h1>T{{}}</h1><p>{text}</div><div class=b>Other {{}}</div>",
             f"<div class=y><h1>T{{}}</h1><section class=z>{text}</section></div><table><tr><td>Other {{}}</table>"]
    rows = [(n, f"http://a.com/{n}", "<body>" + kinds[n % 2].format(n, n)) for n in range(30)]
    got = extract_text(spark.createDataFrame(rows, "n int, url string, html string")).collect()
    assert {row.n: row.text for row in got} == {n: f"T{n}\n{text.strip()}" for n in range(30)}


def test_text_with_a_telling_name_stays_unless_the_template_repeats_it(spark):
    story = "<article><p class=notice>Hint</p><p>" + "Long text of the page " * 20 + "</p>{}</article>"
    about = "<p class='share'>The market share fell to 3%.</p>"
    rows = [(n, "http://a.com/", story.format(about if n == 7 else "")) for n in range(30)]
    got = extract_text(spark.createDataFrame(rows, "n int, url string, html string")).collect()
    text = ("Long text of the page " * 20).strip()
    assert {row.n: row.text for row in got} == {
        n: text + ("\nThe market share fell to 3%." if n == 7 else "") for n in range(30)}
