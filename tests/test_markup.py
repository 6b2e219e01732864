"""Tests for HTML selectors against handwritten cases and Python's HTML parser. All pages are synthetic."""

import html
import json
from html.entities import html5
from random import Random

import pytest
from pyspark.sql.functions import transform

from postloom.functions.markup import (
    get_attribute,
    get_rendered_text,
    get_stripped_text,
    parse_html,
    select_all,
    select_first,
)
from postloom.queries import sites
from postloom.sources import site2, site3
from tests import brute_force
from tests.support import (
    assert_result,
    assert_column_cases,
    make_df,
    collect_tuples,
    write_tables,
)

TEXTS = [
    *[
        "서울",
        " 신입 ",
        "학력무관 경력",
        "정규직",
        "🚀",
        "\n  ",
        "a > b",
        "it's",
        'x="y',
        "& ",
        "<br>",
        "<img alt='a>b'>",
    ],
    *[
        "&nbsp;",
        "&amp;lt;",
        "&lt;b&gt;",
        "&#39;",
        "&#xAC00;",
        "&#32;",
        "<!-- <div> -->",
    ],
]
CLASSES = {
    "div": ["job_condition", "item_recruit_ad"],
    "span": [
        "date",
        "dated",
        site3.TITLE_CLASS,
        " ".join(site3.COMPANY_CLASSES),
        site3.LABEL_CLASS,
    ],
    "h2": ["job_tit"],
    "strong": ["corp_name"],
    "a": ["date"],
}


def random_html(
    rng, depth, tags=("div", "div", "span", "span", "h2", "strong", "a", "a", "a")
):
    """Generate well-formed HTML from the sites' elements with random nesting, casing and attribute syntax."""
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(TEXTS)
    tag = rng.choice(tags)
    attribute_values = {
        "class": rng.choice(["", "z "])
        + rng.choice(CLASSES[tag])
        + rng.choice(["", " y"]),
        "title": rng.choice(
            [" t ", "", 'a "b" <div class="item_recruit">', "it's & </a>"]
        ),
        "href": site3.POSTING_PATH
        + rng.choice([*"123456789", "", "1a"])
        + rng.choice(["", "?a=1&b=2"]),
    }
    attributes = ""
    for name in rng.sample(sorted(attribute_values), rng.choice([1, 3, 3])):
        quote = rng.choice("\"'")
        value = (
            attribute_values[name]
            .replace("&", "&amp;")
            .replace(quote, html.escape(quote))
        )
        attributes += f" {rng.choice([name, name.upper()])}{rng.choice(['=', ' = '])}{quote}{value}{quote}"
    child_tags = [child_tag for child_tag in tags if not tag == child_tag == "a"]
    content = "".join(
        random_html(rng, depth - 1, child_tags) for _ in range(rng.randint(0, 5))
    )
    return f"<{rng.choice([tag, tag.upper()])}{attributes}>{content}</{tag}>"


def extract_texts(elements):
    return transform(elements, lambda element: get_rendered_text(element))


def test_selector_matches_exact_class_names_regardless_of_tag_syntax(spark):
    cases = {
        "<SPAN CLASS='b a'>1</SPAN><span class=a>2</span><span\nid=x class = \"a\tb\">3</span >": [
            "1",
            "2",
            "3",
        ],
        '<span class="aa A a-b">1</span><span data-class="a" title=" class=a ">2</span><spans class="a">3': [],
        "<i title='<span class=a>1</span>'></i><!-- <span class=a>2</span> -->": [],
        '<span title="</span>" class="x-[\'\'] a">1<span class="a">2</span>3</span>4': [
            "123",
            "2",
        ],
    }
    assert_column_cases(
        spark,
        lambda page: extract_texts(select_all(parse_html(page), "span", "a")),
        cases,
    )


def test_element_ends_at_matching_closing_tag(spark):
    nested_divs = "<div>" * 20_000 + "in" + "</div>" * 20_000
    assert_column_cases(
        spark,
        lambda page: get_rendered_text(select_first(parse_html(page), "div")),
        {f"{nested_divs}out": "in"},
    )


@pytest.mark.parametrize("levels", [25, 100, 1000])
def test_fields_do_not_leak_between_deeply_nested_cards(spark, levels):
    def make_site2_card(posting_ref, extra_html):
        return f'<div class="item_recruit" value="{posting_ref}"><h2 class="job_tit"><a>title</a></h2>{extra_html}</div>'

    def make_site3_card(posting_ref, extra_html):
        return f'<div><a href="{site3.POSTING_PATH}{posting_ref}"><span class="{site3.TITLE_CLASS}">t</span></a>{extra_html}</div>'

    nested_divs = "<div>" * levels + "</div>" * levels
    site2_page = make_site2_card(1, nested_divs) + make_site2_card(
        2, f'{nested_divs}<strong class="corp_name">B</strong>'
    )
    company_span = f'<span class="{" ".join(site3.COMPANY_CLASSES)}">B</span>'
    site3_page = make_site3_card(1, nested_divs) + make_site3_card(
        2, nested_divs + company_span
    )
    for parser, body in (
        (site2, json.dumps({"innerHTML": site2_page})),
        (site3, site3_page),
    ):
        cards_df = parser.listings(
            make_df(spark, "list_pages", [{"source": parser.SITE, "body": body}])
        )
        assert collect_tuples(cards_df, "posting_ref", "company") == [
            ("1", ""),
            ("2", "B"),
        ]


def test_extracts_attributes_and_stripped_text(spark):
    def select_first_link(page):
        return select_first(parse_html(page), "a")

    attribute_cases = {
        "<a x title='\"b\" > c' title=d>": '"b" > c',
        "<a title=R&amp;D>": "R&D",
        "<a><b title=x>": "",
        "": "",
    }
    assert_column_cases(
        spark,
        lambda page: get_attribute(select_first_link(page), "title"),
        attribute_cases,
    )
    text_cases = {
        "<a> a b&nbsp;<b> c </b>\n<!-- x --> &lt;d&gt; </a>": "a bc<d>",
        None: "",
    }
    assert_column_cases(
        spark, lambda page: get_stripped_text(select_first_link(page)), text_cases
    )


def test_character_references_are_decoded_once(spark):
    code_points = [
        *range(32, 127),
        *range(128, 260),
        0xAC00,
        0x1F680,
        0,
        0xD800,
        0x110000,
        10**30,
    ]
    references = [
        *html5,
        *(f"#{code_point};" for code_point in code_points),
        *(f"#X00{code_point:x}" for code_point in code_points),
    ]
    texts = [
        f"[&{reference}]"
        for reference in [
            *references,
            "amp;lt;",
            "#38;amp;",
            "Co",
            "unknown;",
            "#;",
            "",
        ]
    ]
    assert_column_cases(
        spark,
        lambda page: get_rendered_text(parse_html(page)),
        {text: html.unescape(text) for text in texts},
    )


def test_malformed_html_is_parsed_leniently(spark):
    # These inputs are intentionally malformed.
    cases = {
        "<div><span>a < b</div><span>outside</span>": ["a < b"],
        "</span><div><span>cut off": ["cut off"],
        "<div><script>'<span>x</span>'</script><span>a</span><![bogus <span>": ["a"],
        "<div>" * 3000 + "<span>deep</span>": ["deep"],
        "<div><span"
        + " a='b'" * 50_000
        + ">"
        + "<i></i>" * 50_000
        + "long</span><!--"
        + "-" * 50_000: ["long"],
        None: None,
    }
    assert_column_cases(
        spark,
        lambda page: extract_texts(
            select_all(select_first(parse_html(page), "div"), "span")
        ),
        cases,
    )


def test_link_is_assigned_to_nearest_ancestor_div(spark):
    def make_link(posting_ref, content=""):
        return f'<a href="/Recruit/GI_Read/{posting_ref}">{content}</a>'

    def make_title(text):
        return f'<span class="{site3.TITLE_CLASS}">{text}</span>'

    inner_card = f"<div>{make_link(2)}{make_title('inner')}</div>"
    page = f"{make_link(1)}<div>{make_title('outer')}{inner_card}{make_link(3, '<div></div>')}{make_link(2)}{make_link(1)}</div>{inner_card}"
    cards_df = site3.listings(
        make_df(spark, "list_pages", [{"source": "site3", "body": page}])
    )
    assert collect_tuples(cards_df, "item_no", "posting_ref", "title") == [
        (2, "2", "inner"),
        (3, "3", "outer"),
    ]


def test_card_extraction_matches_reference_parser_on_random_html(spark, tmp_path):
    rng = Random(1)
    bodies = [
        f'<div class="item_recruit">{random_html(rng, 5)}</div>' * 2
        + random_html(rng, 3)
        for _ in range(200)
    ]
    pages = [
        {"source": "site2", "body": json.dumps({"innerHTML": body})} for body in bodies
    ]
    data_dir = write_tables(
        tmp_path,
        list_pages=pages + [{"source": "site3", "body": body} for body in bodies],
    )
    assert_result(
        sites.site2_card_extract(spark, data_dir), brute_force.site2_cards(data_dir)
    )
    assert_result(
        sites.site2_condition_spans(spark, data_dir), brute_force.site2_cards(data_dir)
    )
    assert_result(
        sites.site3_card_extract(spark, data_dir), brute_force.site3_cards(data_dir)
    )
    assert_result(
        sites.site3_company_label_audit(spark, data_dir),
        brute_force.site3_label_counts(data_dir),
    )
