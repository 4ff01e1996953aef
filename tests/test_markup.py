"""Tests for HTML scanning. All malformed markup here is synthetic."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from prospectra.functions import markup
from prospectra.functions.markup import (
    PhraseSearch,
    SpanSearch,
    ElementSelector,
    extract_script_texts,
    select_elements,
    extract_tag_names,
    with_span_texts,
)
from prospectra.operators.harvest import extract_link_candidates
from prospectra.registry import JOBS
from prospectra.sources.tables import read_table
from tests.support.compare import collect_sorted_tuples
from tests.support.plain_web import parse_html
from tests.support.tables import SITE, make_response, write_tables

UNCLOSED_ROWS = f"<tr><td>{'a' * 30}<td>{'b' * 30}" * 7000


def evaluate(spark, pages, column):
    return [
        row[0]
        for row in spark.createDataFrame([(page,) for page in pages], "html string")
        .select(column)
        .collect()
    ]


def cell_texts_column(html):
    def extract_cell_texts(page):
        return with_span_texts(
            page, lambda get_text: F.transform(page["cells"]["text"], get_text)
        )

    return F.transform(
        F.array(select_elements(html, cells=ElementSelector("td", "text"))),
        extract_cell_texts,
    )[0]


def collect_cell_texts(spark, *pages):
    return evaluate(spark, pages, cell_texts_column("html"))


def get_span_text(page, span):
    return page.text[span.start : span.stop].decode()


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<TD>&nbsp;a<br>b\n<b>c</b> &amp;lt; </td>", ["ab\nc &lt;"]),
        ("<tr><td>a<td>b</tr>c", ["ab", "b"]),
        ("<b><td>a</b>b</td>", ["a"]),
        ("<td>a</p></table>b", ["ab"]),
        ("<td>a<!-- </td><td>b -->c<script>'</td>'</script></td>", ["ac"]),
        ("<td title='>'>1 < 2 <3</td>", ["1 < 2 <3"]),
        ("<td/>a<td class=x/>b", ["", "b"]),
        ("<td>&am<b>p;</b></td>", ["&amp;"]),
        ("<td>cut <a href='x", ["cut"]),
        ("<td>a<!-- never closed <td>b", ["a"]),
        (None, []),
    ],
)
def test_extracts_element_text(spark, html, texts):
    assert collect_cell_texts(spark, html) == [texts]


def test_distinguishes_missing_from_empty_attributes(spark):
    html = """<a><a href><a HREF = "a&amp;b"><a data-href=x><a href=1 href='2'><a title="href=3" href=/4/>"""
    hrefs = select_elements("html", anchors=ElementSelector("a", "href"))["anchors"][
        "href"
    ]
    assert evaluate(spark, [html], hrefs) == [[None, "", "a&b", None, "2", "/4/"]]


def test_both_scanners_match_stdlib_parser_on_tag_soup(spark):
    fragments = [
        "<tr>",
        "</tr>",
        "<td>",
        "<TD a='<td>'>",
        "</td >",
        "<b>",
        "</b>",
        "<br>",
        "<form>",
        "<formula>",
        "x",
        " ",
    ]
    fragments += [
        "&amp;",
        "<!--<td>-->",
        "<script>a<td></script>",
        "<script src=a></script>",
        "<script/>",
        "<td/>",
        "< ",
    ]
    rng = random.Random(0)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    roots = [parse_html(page) for page in pages]

    scan = select_elements(
        "html",
        rows=ElementSelector("tr", counting="td"),
        cells=ElementSelector("td", "text"),
    )
    actual = [
        [
            [
                get_span_text(page, cell.text)
                for cell in page.cells[row.n_before :][: row.n_inside]
            ]
            for row in page.rows
        ]
        for page in evaluate(spark, pages, scan)
    ]
    assert actual == [
        [[cell.text() for cell in row.all("td")] for row in root.all("tr")]
        for root in roots
    ]
    assert evaluate(spark, pages, extract_script_texts("html")) == [
        [script.content() for script in root.all("script")] for root in roots
    ]
    tags = evaluate(spark, pages, extract_tag_names("html", ["td", "form"]))
    assert tags == [
        [element.tag for element in root.all("td", "form")] for root in roots
    ]


def test_tokenizer_fast_path_matches_token_regex():
    fragments = [
        b"<",
        b"<",
        b">",
        b"<a",
        b"</a",
        b"<b>",
        b" c=",
        b"=",
        b'"',
        b"'",
        b"\n",
        b"<!--",
        b"-->",
        b"x",
        b"/",
    ]
    fragments += [
        b"<?",
        b"<script>",
        b"</script>",
        b"<STYLE ",
        b"</style",
        b"<scripted>",
    ]
    rng = random.Random(2)
    pages = [
        b"".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    tokens, texts, offsets = markup._tokenize(pages)
    actual = list(zip(tokens.to_pylist(), texts.to_pylist()))
    expected = [
        list(zip(parts[1::2], parts[2::2]))
        for parts in map(markup._TOKEN_REGEX.split, pages)
    ]
    assert [actual[start:stop] for start, stop in pairwise(offsets)] == expected


def test_span_searches_match_per_element_text_searches(spark):
    fragments = [
        "<td>",
        "<td>",
        "</td>",
        "<tr>",
        "</tr>",
        "a",
        "a",
        "b",
        "é",
        ":",
        " ",
        "\n",
        "&nbsp;",
        "\u2003",
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    phrases = ["aaa", "éb", "aa", "b"]
    marker = "b(?: |\n)*:"
    searches = {
        "phrase": PhraseSearch(phrases),
        "head": SpanSearch(None, ["\n", marker]),
        "tail": SpanSearch(marker, ["\n", marker]),
    }

    def run_reference_search(text):
        head, tail = (
            re.split(f"\n|{marker}", segment)[0].strip()
            for segment in (text, [*re.split(marker, text), ""][1])
        )
        return (
            next(
                (index for index, phrase in enumerate(phrases) if phrase in text), None
            ),
            head,
            tail,
        )

    scans = evaluate(
        spark,
        pages,
        select_elements("html", cells=ElementSelector("td", searches=searches)),
    )
    actual = [
        [
            (
                cell.phrase,
                get_span_text(page, cell.head),
                get_span_text(page, cell.tail),
            )
            for cell in page.cells
        ]
        for page in scans
    ]
    assert actual == [
        [run_reference_search(cell.text()) for cell in parse_html(page).all("td")]
        for page in pages
    ]
    assert sum(bool(tail) for cells in actual for _, _, tail in cells) > 20


def test_outermost_selector_excludes_nested_elements(spark):
    page = (
        "<p><b id=1><b id=2></b><b id=3></p><b id='4'/><b id=5></b><b id=6><b id='7'/>"
    )
    ids = select_elements("html", bold=ElementSelector("b", "id", outermost=True))[
        "bold"
    ]["id"]
    assert evaluate(spark, [page] * 20, ids) == [["1", "4", "5", "6"]] * 20


def test_pathological_pages_are_fully_scanned(spark):
    size = 100_000
    prefixes = [
        "<p>" * size,
        "<" * size,
        f"<a {'b=c ' * size}>",
        f"<!--{'-' * size}-->",
        f"<script>{'<' * size}</script>",
    ]
    pages = [prefix + f"<td>&#{'1' * 9000};end" for prefix in prefixes]
    assert collect_cell_texts(spark, *pages) == [
        ["\N{REPLACEMENT CHARACTER}end"]
    ] * len(pages)
    assert evaluate(spark, pages, extract_tag_names("html", ["td"])) == [["td"]] * len(
        pages
    )


def test_scan_tolerates_invalid_utf8(spark):
    cells = cell_texts_column(F.lit(b"<td>a\xff").cast("string"))
    assert evaluate(spark, [""], cells) == [["a\N{REPLACEMENT CHARACTER}"]]


def test_bare_ampersand_in_attribute_is_not_decoded_as_entity(spark):
    values = ["?id=110101&region=3", "?a&copy=1&not;", "&lt &ltx &#65&#x42; &nosuch;"]
    hrefs = select_elements("html", anchors=ElementSelector("a", "href"))["anchors"][
        "href"
    ]
    assert evaluate(
        spark, ["".join(f'<a href="{value}">' for value in values)], hrefs
    ) == [["?id=110101&region=3", "?a&copy=1¬", "< &ltx AB &nosuch;"]]


def test_batch_with_large_pages_is_scanned_in_chunks_without_data_loss(spark):
    texts = ["a", "b", "x" * (5 << 20), "y" * (1 << 20), "c", "z" * (1 << 20), "d"]
    pages_df = spark.createDataFrame(
        [(n, f"<td>{text}</td>") for n, text in enumerate(texts)], "n int, html string"
    )
    assert collect_sorted_tuples(
        pages_df.coalesce(1).select("n", cell_texts_column("html")[0])
    ) == list(enumerate(texts))


def test_scan_of_unclosed_cells_does_not_exceed_page_size(spark):
    [page] = evaluate(
        spark,
        [UNCLOSED_ROWS],
        select_elements("html", cells=ElementSelector("td", "text", counting="td")),
    )
    assert len(page.text) == 7000 * 60
    assert [(*cell.text, cell.n_inside) for cell in page.cells] == [
        (30 * n, 420_000, 13_999 - n) for n in range(14_000)
    ]


def make_unclosed_result_row(code, scheme=""):
    return f"""<tr><td> {code} <a href='{scheme}PopupCentrer("filiere.php?id=1{code}&region=3")'></a>"""


def write_search_responses(tmp_path, *bodies):
    responses = [
        make_response(index, f"https://{SITE}/find.php", body, params="nbac=1")
        for index, body in enumerate(bodies)
    ]
    return write_tables(tmp_path, responses=responses)


def test_counts_anchors_before_and_inside_each_element(spark):
    cells = select_elements("html", cells=ElementSelector("td", counting="a"))["cells"]
    [actual] = evaluate(
        spark, ["<a></a><tr><td><a></a><td><a/><a></a></tr><a><td></td></a><a>"], cells
    )
    assert [tuple(cell) for cell in actual] == [(1, 3), (2, 2), (5, 0)]


def test_harvests_all_links_from_search_pages_with_unclosed_rows(spark, tmp_path):
    data_dir = write_search_responses(
        tmp_path,
        f"<table>{UNCLOSED_ROWS}</table><table>{make_unclosed_result_row(10101)}</table>",
        "".join(
            make_unclosed_result_row(code, "javascript:")
            for code in range(20000, 23000)
        ),
        "".join(make_unclosed_result_row(code) for code in range(23000, 26000)),
    )
    assert collect_sorted_tuples(
        JOBS["harvest_links"](spark, data_dir), "ramz_code", "ramz_id", "found_by"
    ) == [
        (str(code), f"1{code}", "popup" if 20000 <= code < 23000 else "cell")
        for code in (10101, *range(20000, 26000))
    ]


@pytest.mark.parametrize("finds_per_part", [1, 30, 36, 250_000])
def test_unclosed_cells_match_all_later_anchors_for_any_chunk_size(
    spark, tmp_path, finds_per_part
):
    codes = range(20000, 20006)
    rows_html = "".join(
        make_unclosed_result_row(code, "javascript:")
        + "<a href=other></a>" * (code % 2)
        for code in codes
    )
    data_dir = write_search_responses(
        tmp_path, f"<a href=filiere.php?id=130000></a><table>{rows_html}</table>"
    )
    expected = [
        *(("popup", str(code), f"1{code}") for code in codes),
        *(
            ("cell", str(code), f"1{anchor_code}")
            for code in codes
            for anchor_code in range(code, codes.stop)
        ),
        ("direct", "30000", "130000"),
    ]
    candidates_df = extract_link_candidates(
        read_table(spark, data_dir, "responses"), finds_per_part
    )
    assert collect_sorted_tuples(
        candidates_df, "position", "found_by", "ramz_code", "ramz_id"
    ) == [(position, *candidate) for position, candidate in enumerate(expected, 1)]


def test_counts_unclosed_anchors_and_options_without_copying_all_text(spark, tmp_path):
    anchor = "<a href=ar/>" + "a" * 30
    option = "<option value=1>" + "b" * 30
    body = f"<p>{anchor * 7000}</p><form><select>{option * 7000}"
    data_dir = write_tables(
        tmp_path, responses=[make_response(1, f"https://{SITE}/", body)]
    )
    assert (
        collect_sorted_tuples(
            JOBS["links_matching"](spark, data_dir), "link_text", "n_matching"
        )
        == [("a" * 50, 7000)] * 5
    )
    assert collect_sorted_tuples(
        JOBS["form_inventory"](spark, data_dir), "n_options"
    ) == [(7000,)]
