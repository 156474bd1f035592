"""Test main text extraction from synthetic HTML pages, with and without inferred templates."""

import random
import re
import time
from collections import Counter, defaultdict
from html import unescape

import pytest
from pyspark.sql.functions import collect_list, regexp_extract, regexp_replace

from careloom.llm import markup
from careloom.llm.html_templates import infer_templates, with_main_text
from careloom.llm.page_layout import MatchedPage, TemplateToken, parse_page
from careloom.llm.queries import page_main_text, read_table
from tests.comparing import data_folder
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
)
from tests.planning import capture_query_plans


def make_pages_df(spark, htmls, url=None):
    rows = [(page_id, url, html) for page_id, html in enumerate(htmls)]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def collect_main_texts(pages_df, templates_df=None):
    return [
        row.text
        for row in with_main_text(pages_df, templates_df).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize("emptied", [(), ("FURNITURE_TAGS", "FURNITURE_WORDS")])
def test_main_text_query_extracts_exact_article_text(spark, monkeypatch, emptied):
    for name in emptied:
        monkeypatch.setattr(markup, name, frozenset())
    data_dir = data_folder("sf0.01")
    html_by_id = dict(
        read_table(spark, data_dir, "pages").select("page_id", "html").collect()
    )
    for row in page_main_text(spark, data_dir).collect():
        article = re.search(
            "<article>(.*)</article>", html_by_id.pop(row.page_id), re.DOTALL
        )[1]
        blocks = (
            re.sub("<b>|<br>", " ", part) for part in re.split("</?(?:p|h1)>", article)
        )
        expected = "\n".join(
            filter(None, (" ".join(unescape(b).split()) for b in blocks))
        )
        assert (row.text, row.n_chars) == (expected, len(expected))
    assert not html_by_id


def test_template_removes_boilerplate_without_tag_or_class_hints(spark):
    rng = random.Random(7)
    boilerplate = prose(rng, 150)
    htmls = []
    articles = []
    for page_id in range(12):
        lines = [prose(rng, 20) for _ in range(2 + page_id % 3)] + ["A saying."] * (
            page_id % 2
        )
        promo = '<div class="q">Half price today</div>' * (page_id % 3 == 0)
        body = "".join(f"<p>{line}</p>" for line in lines)
        htmls.append(
            f'<body><div class="x">{boilerplate}</div><div class="y"><h1>Title {page_id}</h1>'
            f'<div class="z">{promo}{body}<div><p>Thanks for reading!</div></div></div>'
            f'<div class="w">{f"<div><p>{prose(rng, 15)}</p></div>" * (page_id % 5)}</div></body>'
        )
        articles.append("\n".join([f"Title {page_id}", *lines]))
    pages_df = make_pages_df(spark, htmls, "https://user@Site.example:8080/page")
    templates_df = infer_templates(pages_df)
    assert {row.host for row in templates_df.collect()} == {"site.example"}
    assert templates_df.filter("is_text").count() == 3
    assert collect_main_texts(pages_df, templates_df) == articles
    assert collect_main_texts(pages_df, templates_df.limit(0)) == [boilerplate] * 12


def test_template_extracts_dataset_articles_without_semantic_tags(spark):
    pages_df = read_table(spark, data_folder("sf0.1"), "pages")
    with_host_df = pages_df.withColumn("host", regexp_extract("url", "//([^/]+)", 1))
    pages_df = with_host_df.join(
        with_host_df.groupBy("host").count().filter("count >= 10"), "host"
    )
    generic_html = regexp_replace(
        "html", r"<(/?)(?:article|div|footer|nav)\b[^>]*>", "<$1div>"
    )
    stripped_df = pages_df.withColumn(
        "html", regexp_replace(generic_html, "<(/?)h1>", "<$1p>")
    )
    articles = collect_main_texts(pages_df)
    templates_df = infer_templates(stripped_df)
    assert (
        collect_main_texts(stripped_df, templates_df) == articles
        and len(articles) > 500
    )
    assert not set(collect_main_texts(stripped_df, templates_df.limit(0))) & set(
        articles
    )


def test_article_text_is_preserved_regardless_of_host_page_count(spark):
    rng = random.Random(8)
    layouts = [
        '<article class="post category-social"><h2>{}</h2>{}</article>',
        '<article><h1>{}</h1><div class="entry-content has-comments">{}</div></article>',
        '<div class="story"><h1>{}</h1>{}</div>',
    ]
    body = (
        '<p>{}</p><div class="lead"><h2>Ingredients</h2></div><ul><li><a href="/x">Linked item</a>'
        '</ul><h2>Method</h2><p>Shares closed at <span class="share-price">{}</span> dollars.</p>'
        '<section id="social-impact"><p>It matters.</p></section><table><tr><td>Serves<td>4</table>'
        '<div class="comment-list">{}</div><p>Enjoy!</p>'
    )
    rows, expected = [], []
    for layout_id, layout in enumerate(layouts):
        for num_pages in (
            num_pages for num_pages in (1, 2, 3, 4, 8) for _ in range(num_pages)
        ):
            page_id = len(rows)
            title = prose(rng, 4)
            paragraph = prose(rng, 40)
            article = layout.format(
                title, body.format(paragraph, page_id, prose(rng, 9))
            )
            html = f'<div class="a"><a href="/">Home</a></div>{article}<div class="b">Terms</div>'
            rows.append((page_id, f"//{layout_id}-{num_pages}.example", html))
            price_line = f"Shares closed at {page_id} dollars."
            lines = [
                "Ingredients",
                "Linked item",
                "Method",
                price_line,
                "It matters.",
                "Serves",
                "4",
            ]
            expected.append("\n".join([title, paragraph, *lines, "Enjoy!"]))
    assert (
        collect_main_texts(spark.createDataFrame(rows, ["page_id", "url", "html"]))
        == expected
    )


def reference_equivalence_classes(htmls):
    """Return the roles in each valid equivalence class, using explicit occurrence vectors."""
    role_orders, tokens, page_counts, prose_by_role = [], {}, [], Counter()
    for elements, blocks in map(markup.read_page, htmls):
        page_tokens = [(e.first, 0, e.role, e.parent.role, None) for e in elements[1:]]
        for position, block in enumerate(blocks):
            page_tokens.append(
                (
                    position,
                    1,
                    block.role,
                    block.element.role,
                    block.element.container.role,
                )
            )
            prose_by_role[block.role] += block.prose
        roles = [token[2] for token in sorted(page_tokens, key=lambda token: token[:2])]
        tokens |= {
            role: (parent, container) for _, _, role, parent, container in page_tokens
        }
        role_orders.append(list(dict.fromkeys(roles)))
        page_counts.append(Counter(roles))
    vectors = {role: tuple(counts[role] for counts in page_counts) for role in tokens}
    recurring_roles = [role for role in tokens if sum(map(bool, vectors[role])) > 1]
    text_roles = [role for role in recurring_roles if tokens[role][1] is not None]
    anchored_roles = {
        role for role in text_roles if vectors[role] in map(vectors.get, tokens[role])
    }
    vector_scores = Counter()
    classes = defaultdict(set)
    for role in text_roles:
        vector_scores[vectors[role]] += (
            prose_by_role[role] if role in anchored_roles else -prose_by_role[role]
        )
    for role in recurring_roles:
        if role not in text_roles or (
            role in anchored_roles and vector_scores[vectors[role]] >= 0
        ):
            classes[tokens[role][0], vectors[role]].add(role)

    def has_consistent_order(roles):
        order_counts = Counter(
            filter(
                None, (tuple(r for r in order if r in roles) for order in role_orders)
            )
        )
        return max(order_counts.values()) / order_counts.total() >= 0.8

    return sorted(
        sorted(roles) for roles in classes.values() if has_consistent_order(roles)
    )


def test_equivalence_classes_match_reference(spark):
    rng = random.Random(9)

    def generate_element(depth):
        tag = rng.choice(["div", "div", "nav", "section", "h2"])
        css_class = rng.choice("ab")
        children = [
            generate_element(depth - 1) for _ in range(rng.randrange(3) * (depth > 0))
        ]
        return f'<{tag} class="{css_class}">{rng.choice([css_class, css_class, "x"])}{"".join(children)}</{tag}>'

    htmls = [
        f"<body><footer>fixed</footer>{generate_element(2)}{generate_element(2)}</body>"
        for _ in range(30)
    ]
    htmls += htmls[:3]
    templates_df = infer_templates(make_pages_df(spark, htmls, "//a.example"))
    classes = (
        templates_df.groupBy("parent", "vector").agg(collect_list("role")).collect()
    )
    assert sorted(
        sorted(roles) for *_, roles in classes
    ) == reference_equivalence_classes(htmls)
    assert templates_df.filter("is_text").count() > 1


def test_pages_are_parsed_once_and_no_text_is_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = capture_query_plans(
        lambda: with_main_text(make_pages_df(session, ["<p>a", "<p>b"], "//a.example"))
    )
    [final_join_plan] = [
        plan for plan in plans.split("Physical Plan") if "texts#" in plan
    ]
    above_text_scan = final_join_plan.partition("FileScan")[0]
    assert "SortMergeJoin" in above_text_scan and "Exchange" not in above_text_scan
    assert "html#" not in plans


def test_template_matching_runs_in_linear_time():
    def measure_cpu_seconds(num_containers):
        start_time = time.process_time()
        tokens, regions, lines, _ = parse_page("<div>text</div>" * num_containers)
        template_tokens = [
            TemplateToken(position, 1.0, 1.0, True) for position in range(len(tokens))
        ]
        MatchedPage(regions, lines, template_tokens).article()
        return time.process_time() - start_time

    assert measure_cpu_seconds(64_000) < 64 * measure_cpu_seconds(4_000)


def test_unnamed_siblings_are_layout_if_count_is_fixed_and_list_if_it_varies(spark):
    rng = random.Random(19)
    articles = [
        [prose(rng, 30) for _ in range(1 + page_id % 5)] for page_id in range(10)
    ]
    bodies = ["".join(f"<div>{line}</div>" for line in lines) for lines in articles]
    htmls = [
        f"<table><tr><td>{prose(rng, 8)}<td>{body}<td>{prose(rng, 9)}</table>"
        for body in bodies
    ]
    assert collect_main_texts(make_pages_df(spark, htmls, "//a.example")) == list(
        map("\n".join, articles)
    )


def test_template_excludes_equivalence_class_with_inconsistent_order(spark):
    headings = ["<h2>one</h2>", "<h3>two</h3>"]
    htmls = [
        f"<body><div>{''.join(headings[:: (-1) ** n])}</div>{n}</body>"
        for n in range(8)
    ]
    tags_df = infer_templates(make_pages_df(spark, htmls, "http://a.example")).filter(
        "not is_text"
    )
    assert tags_df.count() == 2


def test_article_duplicated_across_all_host_pages_is_preserved(spark):
    htmls = [
        f"<div>{n}</div><article><h1>Same</h1><p>All the same</article>"
        for n in range(9)
    ]
    assert (
        collect_main_texts(make_pages_df(spark, htmls, "http://a.example/"))
        == ["Same\nAll the same"] * 9
    )


def test_extracts_text_from_standalone_and_malformed_pages(spark):
    cases = {
        None: "",
        "": "",
        "plain &lt;b&gt; &amp;amp; 1 < 2 &#128512;": "plain <b> &amp; 1 < 2 😀",
        "<P>a\n\t<B>b</b>c<BR>d<p>e<ul><li>f<li>g</ul></i>h": "a bc d\ne\nf\ng\nh",
        '<p title="a>b">x<script>"</p>"</script><!-- <p>no --><style>p{}</style>y': "xy",
        "<nav>menu</nav><article></article><footer>foot</footer>": "",
        "<article><header><h1>T</h1>By A</header><p>Some long text<form><p>Mail</p></form>"
        '<aside>s</aside><p hidden>h<div id="comments">c</div><article>r</article>': (
            "T\nSome long text"
        ),
        '<body class="has-sidebar"><form><h1>T</h1><p>x <span class="ad">buy</span>y': "T\nx y",
        '<main><p>text<ul><li><a href="/">linked item</a></ul></main>': "text\nlinked item",
        f"<p>&#{'7' * 5000};&#{'0' * 5000}65;&#x{'f' * 5000};": "\ufffdA\ufffd",
        "<div><p>ab</div><section><p>cd</section>": "ab",
        "a<br>b<br> <br/>c": "a b\nc",
        "<p>cut off <a href=": "cut off",
        "<div>" * 20_000 + "deep": "deep",
        "<p>long" * 50_000: "\n".join(["long"] * 50_000),
    }
    assert collect_main_texts(make_pages_df(spark, cases)) == list(cases.values())


def test_handles_empty_input_duplicate_rows_and_clashing_columns(spark):
    assert collect_main_texts(make_pages_df(spark, [])) == []
    page_df = with_clashing_columns(make_pages_df(spark, ["<p>x"], "not a url"))
    result_df = with_main_text(page_df.union(page_df).selectExpr("*", "1 as text"))
    assert_clashing_columns_survive(result_df)
    assert [row.text for row in result_df.collect()] == ["x", "x"]
