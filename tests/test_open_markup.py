"""Tests on synthetic pages with unclosed rows, options and forms, where each element contains all later ones."""

import random

import pytest
from pyspark.sql import functions as F

from prospectra.operators import elements
from prospectra.registry import JOBS
from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.site import FIELD_LABELS, SEARCH_PARAMS
from tests.support.tables import (
    SITE,
    detail_page,
    detail_url,
    link,
    raw_page,
    make_response,
    write_tables,
)

HOME_URL = f"https://{SITE}/index.php"
N_ROWS, N_OPTIONS = 7000, 5000

UNCLOSED_ROWS = f"<tr><td>{'a' * 30}<td>{'b' * 30}" * N_ROWS
CONTACT_TEXT = "Institute\nالعنوان : 1 Harbour Road الهاتف: 555"


def make_table_html(rows_html):
    return (
        f'<table class="news table">{rows_html}</table><script>{{2024: 120.5}}</script>'
    )


@pytest.fixture(scope="module")
def long_tables(tmp_path_factory):
    pages = [
        detail_page(university="Before the news")
        + f'<table class="news">{UNCLOSED_ROWS}</table>',
        make_table_html(
            f"<tr><td>{FIELD_LABELS['university']}</td><td>Closed</td></tr>{UNCLOSED_ROWS}"
        ),
        make_table_html(
            f"{UNCLOSED_ROWS}<tr><td>{FIELD_LABELS['university']}<td> Innermost "
        ),
        make_table_html(
            "<tr><td>a<td>b\n" * N_ROWS
            + f"<tr><td>{FIELD_LABELS['institution']}<td>{CONTACT_TEXT}"
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("long_tables"),
        raw_pages=[raw_page(*indexed_page) for indexed_page in enumerate(pages)] * 2,
        ramz_links=[link(n, f"1000{n}") for n in range(len(pages))],
        responses=[
            make_response(n, detail_url(f"11000{n}"), page)
            for n, page in enumerate(pages)
        ],
    )


@pytest.fixture(scope="module")
def long_form(tmp_path_factory):
    options = "".join(f"<option value=v{n}>track {n:04d} " for n in range(N_OPTIONS))
    valid_select = "<select name=sound><option value=0>-</option><option value=1>Arts</option></select>"
    home_html = f"<form action=find.php>{valid_select}<select name=open><option value=x>إختر{options}</select></form>"
    results_html = "".join(
        f'<a href="filiere.php?id=1{code}"></a>' for code in range(20000, 20100)
    )
    search_response = make_response(
        2,
        f"https://{SITE}/find.php",
        results_html,
        params=SEARCH_PARAMS % f"v{N_OPTIONS - 1}",
    )
    return write_tables(
        tmp_path_factory.mktemp("long_form"),
        responses=[
            make_response(1, HOME_URL, home_html),
            search_response,
            make_response(3, detail_url(110101), method="HEAD"),
        ],
        bac_tracks=[dict(bac_value="1", bac_text="Arts", prefix="1")],
    )


@pytest.fixture(scope="module")
def tag_soup(tmp_path_factory):
    rng = random.Random(0)

    def generate_pages(prefix, fragments):
        return [
            prefix + "".join(rng.choices(fragments, k=rng.randrange(70)))
            for _ in range(80)
        ]

    table_fragments = [
        *["<tr><td>", "<td>"] * 4,
        "</td>",
        "</tr>",
        "<table>",
        "</table>",
        " ",
        "\n",
        "&nbsp;",
        "x",
        "y",
        ":",
    ]
    table_fragments += [
        ":",
        FIELD_LABELS["measure"],
        *[FIELD_LABELS["institution"]] * 2,
        "الجا",
        "معة",
        "العنوان",
        "الهاتف :",
    ]
    form_fragments = [
        "<form>",
        "<form action=a method=post>",
        "</form>",
        "<select>",
        "<select name=s>",
        "</select>",
        " ",
    ]
    form_fragments += [
        "<input name=i>",
        "<button>",
        "<option>",
        "</option>",
        "</option>",
        "إختر",
        "x",
        "y",
    ]
    form_fragments += [f"<option value={value}>" for value in range(6)]
    return write_tables(
        tmp_path_factory.mktemp("tag_soup"),
        raw_pages=[
            raw_page(*indexed_page)
            for indexed_page in enumerate(
                generate_pages("<table class=table>", table_fragments)
            )
        ]
        * 2,
        responses=[
            make_response(
                n, f"https://{n}.example.org/index.php", page, site=f"{n}.example.org"
            )
            for n, page in enumerate(generate_pages("", form_fragments))
        ],
    )


@pytest.mark.parametrize("job", ["parse_pages", "incremental_parse"])
def test_parses_record_from_table_with_thousands_of_unclosed_rows(
    spark, long_tables, job
):
    columns = (
        "reject_reason",
        "university",
        "institution",
        "address",
        "phone",
        "score_history",
    )
    assert collect_sorted_tuples(JOBS[job](spark, long_tables), "raw_id", *columns) == [
        (0, None, "Before the news", "", "", "", ""),
        (1, None, "Closed", "", "", "", "2024=120.5"),
        (2, None, "Innermost", "", "", "", "2024=120.5"),
        (3, None, "", "Institute", "1 Harbour Road", "555", "2024=120.5"),
    ]


def test_top_universities_includes_pages_with_unclosed_rows(spark, long_tables):
    result_df = JOBS["top_universities_from_pages"](spark, long_tables)
    assert collect_sorted_tuples(result_df, "university") == [
        ("Before the news",),
        ("Closed",),
        ("Innermost",),
    ]


def test_lists_all_unclosed_rows_when_total_text_exceeds_heap_size(spark, long_tables):
    rows_df = JOBS["label_value_rows"](spark, long_tables).filter("raw_id IN (1, 2)")
    sizes_df = rows_df.groupBy("raw_id").agg(
        F.count_distinct("position"), F.sum(F.expr("octet_length(label || value)"))
    )
    unclosed_row_bytes = sum(120 * n - 30 for n in range(1, N_ROWS + 1))
    assert collect_sorted_tuples(sizes_df) == [
        (1, N_ROWS + 1, unclosed_row_bytes + 20),
        (2, N_ROWS + 1, unclosed_row_bytes + 48 * N_ROWS + 33),
    ]


def test_splits_contact_block_for_every_unclosed_ancestor_row(spark, long_tables):
    assert collect_sorted_tuples(JOBS["split_contact_block"](spark, long_tables)) == [
        (
            3,
            position,
            "Institute" if position > N_ROWS else "b",
            "1 Harbour Road",
            "555",
        )
        for position in range(1, N_ROWS + 2)
    ]


@pytest.mark.parametrize(
    ("job", "text"), [("track_options", "bac_text"), ("select_options", "text")]
)
def test_extracts_all_unclosed_options_from_large_form(spark, long_form, job, text):
    options_df = JOBS[job](spark, long_form).selectExpr(
        "select_name", f"left({text}, 10)", f"octet_length({text})"
    )
    tracks = [
        ("open", f"track {n:04d}", 11 * (N_OPTIONS - n) - 1) for n in range(N_OPTIONS)
    ]
    placeholders = [("open", "إخترtrack ", 11 * N_OPTIONS + 7), ("sound", "-", 1)] * (
        job == "select_options"
    )
    assert collect_sorted_tuples(options_df) == [
        *tracks,
        *placeholders,
        ("sound", "Arts", 4),
    ]


def test_form_with_thousands_of_unclosed_options_remains_link_source(spark, long_form):
    links_df = JOBS["endpoint_fallback"](spark, long_form)
    assert (
        collect_sorted_tuples(links_df, "bac_text", "track_position", "endpoint_rank")
        == [("track 4999", N_OPTIONS + 1, 0)] * 100
    )
    assert collect_sorted_tuples(JOBS["source_fallback"](spark, long_form)) == [
        (SITE, 100, 1, 0, "form")
    ]


def test_lists_control_for_every_unclosed_ancestor_form(spark, tmp_path):
    n_forms = 400
    body = (
        "".join(
            f"<form action={n}><input name={n} type={'t' * 1000}>"
            for n in range(n_forms)
        )
        + "<form>"
    )
    controls_df = JOBS["form_inventory"](
        spark, write_tables(tmp_path, responses=[make_response(1, HOME_URL, body)] * 2)
    )
    matches_position = "action = string(form_position - 1) AND control_name = string(form_position + control_position - 2)"
    counts_df = controls_df.groupBy("form_position").agg(
        F.count("*"), F.count_if(F.expr(matches_position))
    )
    assert collect_sorted_tuples(counts_df) == [
        (n + 1, max(n_forms - n, 1), n_forms - n) for n in range(n_forms + 1)
    ]


@pytest.mark.parametrize("part_bytes", [1, 300])
@pytest.mark.parametrize(
    "job",
    "label_value_rows split_contact_block unmatched_labels select_options track_options form_inventory".split(),
)
def test_rows_match_reference_parser_for_any_chunk_size(
    spark, tag_soup, monkeypatch, job, part_bytes
):
    monkeypatch.setattr(elements, "PART_BYTES", part_bytes)
    expected = plain.VERSIONS[job](tag_soup)
    assert len(expected) > 10
    assert_same_rows(rows_of(JOBS[job](spark, tag_soup)), expected)


def test_records_match_reference_parser_on_tag_soup(spark, tag_soup):
    expected = plain.parse_pages(tag_soup)
    assert all(
        any(row[field] for row in expected)
        for field in ("institution", "address", "phone", "measure")
    )
    assert_same_rows(rows_of(JOBS["parse_pages"](spark, tag_soup)), expected)
