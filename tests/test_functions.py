"""Test column expressions for text, numbers, times and URLs."""

import sys
from datetime import date
from itertools import product
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from prospectra.functions import scores, text, times, urls
from tests.support.plain_web import resolve_url


def apply(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.is_blank, {None: True, "": True, " \xa0": True, "-": False, "0": False}),
        (text.is_filled, {None: False, "": False, " ": True, "-": False, " -": True}),
        (
            text.is_stated,
            {
                None: False,
                "": False,
                "\n": False,
                "\t-\xa0": False,
                "--": True,
                "0": True,
            },
        ),
        (text.squeeze, {"\xa0a \n b\t": "a b"}),
        (
            text.name_key,
            {"آ أ\xa0إ\N{ARABIC TATWEEL}ى": "اااي", "A b": "Ab", None: None},
        ),
        (
            lambda col: text.truncate_text(col, 2),
            {"🎓🎓": "🎓🎓", "🎓🎓🎓": "🎓🎓...", None: None},
        ),
        (
            scores.number,
            {" +1.50\xa0": 1.5, "-2": -2.0}
            | dict.fromkeys(["12,5", "NaN", "1e2", "1.", ".5", "١٢", "1d", ""]),
        ),
        (
            scores.rate,
            {"87%": 87.0, " 87.5 % ": 87.5, "120": 120.0}
            | dict.fromkeys(["87%%", "%", "n/a", "8 7%"]),
        ),
        (
            scores.exact_score,
            {
                "0": "",
                "-0.0": "",
                "220": "22",
                " +098.50": "0985",
                f"1.{'0' * 50}7": f"001{'0' * 50}7",
            }
            | dict.fromkeys(
                [
                    "220.001",
                    f"220.{'0' * 50}1",
                    "-1",
                    f"-0.{'0' * 50}1",
                    "1000",
                    "9" * 50,
                    "x",
                ]
            ),
        ),
        (
            scores.is_score_year,
            {"2011": True, "2024": True, "2010": False, "2025": False, "2024\n": False},
        ),
        (
            times.parse_date,
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(["2025-02-29", "2025-1-5", "2025-01-05 "]),
        ),
        (
            lambda col: F.unix_seconds(times.parse_utc_time(col)),
            {"1970-01-01 01:00:00": 3600, "1970-01-01 25:00:00": None},
        ),
        (urls.id_prefix, {"110101": "1", "10101": "", "7": "", None: None}),
        (urls.id_code, {"110101": "10101", "7": "7", None: None}),
        (urls.storage_key, {"https://a.org/B.php?x=1": "https__a_org_B_php?x=1.html"}),
        (
            urls.web_page_url,
            {"HTTP://a/b#c": "HTTP://a/b", "mailto:a": None, "httpx://a": None},
        ),
        (
            lambda col: urls.get_query_param(col, "id"),
            {
                "?id=&id=a+b%20%D8%A7": "a b ا",
                "?id=5%#6": "5%",
                "?uid=1": None,
                "#?id=1": None,
                "/&id=1": None,
            },
        ),
    ],
)
def test_expression_returns_expected_values(spark, function, expected):
    assert apply(spark, function, expected) == expected


def test_whitespace_constant_and_regex_match_same_characters(spark):
    whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(text.WHITE_SPACE) == whitespace
    actual = apply(spark, text.is_stated, [*whitespace, "\x1c", "\N{ZERO WIDTH SPACE}"])
    assert {
        character for character, is_stated in actual.items() if not is_stated
    } == whitespace


@pytest.mark.parametrize(
    "base", ["http://a/b/c/d;p?q#f", "https://a", "https://a/b/", "https://a/b?x=/y"]
)
def test_resolve_url_follows_rfc_3986(spark, base):
    tokens = ["", "g", ".", "..", "/", "//", "?y/../z", "#s/./t", "g.", "http://h/"]
    hrefs = {"".join(parts) for parts in product(tokens, repeat=4)} | {
        "mailto:x",
        "1a:b",
        "../../../../g/./h/..",
    }
    resolved_urls = apply(
        spark, lambda href: urls.resolve_url(F.lit(base), href), hrefs
    )
    assert resolved_urls == {href: resolve_url(base, href) for href in hrefs}
    # urljoin also collapses repeated slashes, so only compare hrefs that have none.
    assert all(
        resolved_urls[href] == urljoin(base, href)
        for href in hrefs
        if href and "//" not in href
    )
