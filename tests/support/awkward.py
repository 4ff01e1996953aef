"""Generate random input tables that cover the edge cases their schemas allow.

Values are drawn from small pools, so ties, duplicates and hot keys are common. All names, phone numbers and
malformed HTML, JSON and CSV in this module are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from prospectra.schemas import (
    IMAGE_LISTS,
    LINK_FIELDS,
    PAGE_FIELDS,
    PUBLISHED_FIELDS,
    SERVICE_TASKS,
)
from tests.support.site import (
    ARABIC_ENTRY_PATHS,
    FIELD_LABELS,
    SEARCH_PARAMS,
    SEARCH_PATHS,
)
from tests.support.tables import (
    RUN_IDS,
    timestamp_at,
    data_file,
    detail_url,
    link_fields,
    make_response,
)

SITES = [f"{letter}.example.org" for letter in "aaaabcdef"]
CODES = [
    "10101",
    "10102",
    "10200",
    "10203",
    "10999",
    "11100",
    "11150",
    "12050",
    "13000",
    "13001",
    "15000",
    "99950",
]
EDGE_CASE_CODES = ["00012", "7", "1010x", "١٠١٠١", ""]
MISSING_VALUES = [None, "", " ", "-", " -\xa0", "\t\N{EM SPACE}"]
NAMES = [
    "معهد أ",
    "معهد  ا",
    "معه\N{ARABIC TATWEEL}د آ",
    "كلية مبنى",
    "كلية مبني",
    "كليه مبني",
    "Inst B",
    "Inst C",
    "Ins",
    "\N{ARABIC TATWEEL}",
]
TEXTS = [
    'a "b", c\\',
    "x\r\ny\rz\n",
    " edge ",
    "#🎓",
    "\\",
    '"',
    "\\N",
    "null",
    "é" * 60,
    "🎓" * 61,
    "\N{FULLWIDTH TILDE}",
]
SCORES = [
    "100",
    "100.0",
    "105",
    "105.001",
    "95",
    "107",
    "99.99",
    "110.5",
    "+110.50",
    " 133.33\xa0",
    "0",
    "220",
    "-0",
]
EDGE_CASE_SCORES = [
    "220.01",
    "-1",
    "12,5",
    "NaN",
    "1e2",
    "١٠٠",
    "100.",
    ".5",
    "1 0",
    "999999",
]
YEARS = [*map(str, range(2009, 2027)), " 2020", "2020.0", "٢٠٢٠", ""]
HREFS = [
    *[
        "",
        "#top",
        "?id=7",
        "?id=&amp;id=a+b%20c%zz%D8%A7",
        "ar/",
        "AR/",
        "calendar/",
        "/ar/index.php",
        "./n1.html",
    ],
    *[
        "../../n2.html",
        "/a/./b/../../n3.html#x",
        "..",
        "n4.html?x=../y",
        " \n/n5.html\xa0",
        "//b.example.org/ar/",
    ],
    *[
        "HTTP://c.example.org/x/..",
        "mailto:a@example.org",
        "javascript:void(0)",
        "https://c.example.org/n1.html",
    ],
]
PATHS = [
    "/index.php",
    *ARABIC_ENTRY_PATHS,
    *(f"/n{i}.html" for i in range(1, 7)),
    "/n1_html",
    "/n1/html",
    "",
]
HTML_NOISE = [
    "<!-- <table class=table><form><a href='ar/hidden'><script>function</script> -->",
    "<script>var s = '<form><td></p>'; function f() {}</script>",
    "<SCRIPT src='submit.js'></SCRIPT>",
    "<style>a::after { content: '<select>' }</style>",
    '<p title="a > <table> b">1 < 2 &amp; 3 &gt; 2',
    "</div></td><br/><img src=x.png><formula><tablet></tablet></formula>",
    "<a name=top>no href</a><a href>bare href</a>",
    "<form></form><FORM action='' method=Post><input><button type=''>go</button></FORM>",
]


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    tracks = [("1", "T1", "1"), ("2", "T2", "9"), ("10", "T1", "")]
    return {
        "responses": gen.responses(),
        "ramz_links": [
            gen.link(link_id) for link_id in gen.sample(range(-50, 10**12), 700)
        ],
        "raw_pages": gen.with_repeats([gen.raw_page(raw_id) for raw_id in range(150)]),
        "detail_records": [
            gen.record(record_id) for record_id in gen.sample(range(10**6), 900)
        ],
        "data_files": [gen.data_file(file_id) for file_id in range(90)],
        "institutions": [
            gen.institution(institution_id) for institution_id in range(25)
        ],
        "enrichments": [gen.enrichment(enrichment_id) for enrichment_id in range(250)],
        "call_logs": gen.with_repeats([gen.call_log(log_id) for log_id in range(60)]),
        "assets": [gen.asset(asset_id) for asset_id in range(90)],
        "student_profiles": [gen.student(student_id) for student_id in range(300)],
        "bac_tracks": [
            dict(zip(("bac_value", "bac_text", "prefix"), track)) for track in tracks
        ],
        "program_codes": [
            dict(program_code=code, program_name=gen.choice(NAMES))
            for code in ("101", "012", "7", "200")
        ],
        "job_postings": gen.with_repeats(
            [gen.posting(posting_id) for posting_id in range(600)]
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, typical_probability=0.8):
        return self.choice(
            typical_values if self.random() < typical_probability else edge_cases
        )

    def some(self, pool, max_count):
        return self.choices(pool, k=self.randint(0, max_count))

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def time(self):
        return timestamp_at(self.choice([0, 0, 1, 23, 24, 25, 48])) + timedelta(
            microseconds=self.choice([0, 0, 1, -1])
        )

    def link_fields(self, site):
        fields = link_fields(
            self.mostly(CODES, EDGE_CASE_CODES, 0.9), self.choice("112"), site
        )
        edge_cases = [
            None,
            "",
            "10101",
            "9910101",
            detail_url("%3110101#x", site),
            detail_url("&id=110101", site),
        ]
        return fields | {
            name: self.choice(edge_cases)
            for name in LINK_FIELDS
            if self.random() < 0.07
        }

    def link(self, link_id):
        site = self.choice(SITES)
        run_id = self.mostly(RUN_IDS[:1], RUN_IDS, 0.6)
        return dict(
            link_id=link_id, site=site, run_id=run_id, collected_at=self.time()
        ) | self.link_fields(site)

    def responses(self):
        requests = []
        for site in sorted(set(SITES)):
            requests += [
                (site, f"https://{site}{path}", "GET", None, self.plain_page)
                for path in PATHS
            ]
            for path in ("/find.php", *SEARCH_PATHS):
                for params in (
                    *(SEARCH_PARAMS % track for track in "123"),
                    "nbac=&nbac=%34+",
                    "",
                ):
                    requests += [
                        (
                            site,
                            f"https://{site}{path}",
                            method,
                            params,
                            self.result_page,
                        )
                        for method in ("GET", "POST")
                    ]
            for ramz_id in (
                prefix + code
                for prefix in ("", "1", "2", "9")
                for code in (*CODES, "100500", "13")
            ):
                requests += [
                    (site, detail_url(ramz_id, site), "GET", None, self.detail_page)
                ]
                requests += [
                    (site, detail_url(ramz_id, site), "HEAD", None, lambda: None)
                ] * (site < "d")
        rows = []
        for site, url, method, params, make_page in requests:
            is_home = url == f"https://{site}/index.php" and site < "f"
            for _ in range(2 if is_home else self.choice([0, 1, 1, 2])):
                status = (
                    200
                    if is_home
                    else self.mostly([200], [404, 429, 503, 302, None], 0.65)
                )
                body = (
                    self.home_page()
                    if is_home
                    else self.mostly([make_page()], [None, "", " "], 0.9)
                )
                request = dict(
                    site=site, method=method, params=params, fetched_at=self.time()
                )
                rows.append(
                    make_response(
                        len(rows),
                        url,
                        body,
                        status=status,
                        error=None if status else "timeout",
                        **request,
                    )
                )
        return self.with_repeats(rows)

    def plain_page(self):
        anchors = [
            f'<a href="{href}">{self.choice(TEXTS)}<b>&nbsp;bold</b> </a>'
            for href in self.some(HREFS, 14)
        ]
        parts = anchors + self.some(HTML_NOISE, 4)
        return "<html><body>" + "".join(self.sample(parts, len(parts)))

    def home_page(self):
        options = [
            "<option value=0>none</option>",
            "<option value=3>إختر</option>",
            "<option>no value</option>",
        ]
        options += [
            "<option value='2'> </option>",
            "<option value=' 1'>spaced</option>",
            "<OPTION VALUE=3>open",
        ]
        options = self.some(options, 4) + [
            f'<option value="{track}">&nbsp;T{track}</option>'
            for track in self.some("123", 9)
        ]
        action = self.choice(
            [
                "",
                "action=''",
                "action=find.php",
                'action="/x/../find.php"',
                "action=/gone.php",
            ]
        )
        form = f"<form {action}><select name=nbac>{''.join(options)}</select><select></select><input name=q></form>"
        return f"{form}<select><option value=2>outside</option></select>{self.plain_page()}"

    def result_page(self):
        def make_cell():
            code = self.mostly(CODES, [str(self.randrange(20000, 21000))], 0.3)
            query = self.mostly(
                [f"id=1{code}"],
                [
                    f"id={code}",
                    "id=",
                    f"uid={code}",
                    f"id=&amp;id=%31{code}#top",
                    "id=7",
                ],
            )
            target = (
                self.mostly(
                    ["ar/dynamique/"],
                    ["/x/../ar/dynamique/", "//b.example.org/", "../", ""],
                )
                + f"filiere.php?{query}"
            )
            js_function = self.mostly(
                ["javascript:PopupCentrer"],
                ["JavaScript:PopupCentrer", "PopupCentrer", "javascript:open"],
            )
            href = self.choice(
                [
                    target,
                    f"{js_function}(&quot;{target}&quot;,1)",
                    f'{js_function}("help.php","{target}")',
                ]
            )
            text = self.choice(
                [
                    code,
                    "more",
                    f"x{code}",
                    f"1234567 ({code}1)",
                    f"{code}_",
                    "١٠١٠١",
                    f"1<b>{code[1:]}</b>",
                ]
            )
            return (
                f"<td><a href='{href}'>{text}</a>{self.mostly([' </td>'], [' '], 0.95)}"
            )

        rows = "".join(
            f"<tr>{make_cell()}{make_cell()}</tr>"
            for _ in range(self.choice([0, 0, 1, 3, 45]))
        )
        return self.mostly(
            [f"<table>{rows}</table>"], [f"<table><tr><td><table>{rows}</table>"]
        ) + self.choice(HTML_NOISE)

    def detail_page(self):
        def make_row():
            phrase = self.choice([*FIELD_LABELS.values(), *["المؤسسة", "الجامعة"] * 3])
            label = self.mostly(
                [phrase, f"<b>{phrase} :</b>"],
                ["", "other", "طاقة الاستعاب", f"المؤسسة {phrase}"],
            )
            fragments = [
                *NAMES[:4],
                "العنوان :",
                "الهاتف\xa0\n:",
                "الهاتف",
                "\r\n",
                "<br>",
                " ",
                "00 123 456",
            ]
            nested_table = "<table><tr><td>الولاية</td><td>inner</td></tr></table>"
            value = (
                "".join(self.some(fragments, 7))
                if "المؤسسة" in label
                else self.choice([*NAMES, "", "&nbsp;", "-", nested_table])
            )
            return self.mostly(
                [f"<tr><td>{label}</td><TD><p>{value}</TD></tr>"],
                [f"<tr><th>{label}</th><td>{value}</td></tr>"],
            )

        def make_table():
            classes = self.mostly(
                ["table", "'wide\n table'"], ["Table", "table-menu", "''"], 0.7
            )
            return f"<table class={classes}>{''.join(make_row() for _ in range(self.randrange(12)))}"

        def make_script():
            pairs = (
                f'"{year}": {self.mostly(SCORES, EDGE_CASE_SCORES)}'
                for year in self.some(YEARS[10:], 6)
            )
            return f"<script>h = {{{', '.join(pairs)}}}; // {self.choice(['', '2023'])}</script>"

        return f"2024: 111 {make_script()}{self.choice(HTML_NOISE)}{make_table()}</table>{make_script()}{make_table()}"

    def raw_page(self, raw_id):
        site = self.choice(SITES[:6])
        link = self.mostly([self.link_fields(site)], [None], 0.95)
        html = self.mostly([self.detail_page()], MISSING_VALUES, 0.9)
        return dict(
            raw_id=raw_id,
            site=site,
            run_id=self.choice(RUN_IDS),
            ramz_info=link,
            html_content=html,
            scraped_at=self.time(),
        )

    def record(self, record_id):
        site = self.choice(SITES)
        code = self.mostly(
            [*CODES, *EDGE_CASE_CODES], [str(self.randrange(20000, 20500))], 0.5
        )
        years = self.mostly([YEARS[6:16]], [self.some(YEARS, 8)], 0.5)
        history = {
            year: self.mostly(SCORES, [*EDGE_CASE_SCORES, *MISSING_VALUES], 0.9)
            for year in years
        }
        values_by_field = dict.fromkeys(PAGE_FIELDS, ["same"]) | {
            "university": [*NAMES, *TEXTS[-3:]],
            "governorate": ["North", "South"],
            "institution": [NAMES[0]] * 12 + NAMES,
            "phone": [
                "1234567",
                *(f"00 {n} 000-000" for n in self.sample(range(400), 2)),
            ],
            "specialization": NAMES[2:6],
            "training_field": ["Law", "Law", "Art", " Art"],
            "capacity_2025": [
                "10",
                " 007 ",
                "999999999",
                "1234567890",
                "+5",
                "٥",
                "1.0",
            ],
            "geographic_distribution": ["نعم", "نعم", "لا", " نعم"],
            "conditions": TEXTS,
            "last_oriented_score_2024": [
                self.mostly(
                    [*SCORES, *[f"{self.uniform(98, 104):.2f}"] * 15],
                    EDGE_CASE_SCORES,
                    0.9,
                )
            ],
        }
        return dict(
            record_id=record_id,
            site=site,
            run_id=self.choice(RUN_IDS),
            ramz_code=code,
            ramz_url=detail_url(f"1{code}", site),
            bac_type=self.mostly(["T1", "T1", "T2"], ["", "-", " "], 0.93),
            score_history=self.mostly([history], [None, {}], 0.9),
            extraction_timestamp="2025-03-01T00:00:00",
            **{
                field: self.mostly(values, MISSING_VALUES, 0.88)
                for field, values in values_by_field.items()
            },
        )

    def json_text(self, value):
        """Serialize the value to JSON, randomly dropping fields, changing types or corrupting the whole document."""

        def corrupt(node, replacements=(None, "7", 7.5, True, [], {}, [[1]])):
            if self.random() < 0.04:
                return self.choice(replacements)
            if isinstance(node, dict):
                return {
                    name: corrupt(member)
                    for name, member in node.items()
                    if self.random() < 0.95
                }
            return (
                [corrupt(element) for element in node]
                if isinstance(node, list)
                else node
            )

        text = json.dumps(corrupt(value), ensure_ascii=self.random() < 0.5)
        invalid_payloads = [
            None,
            "",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            text + text,
            f"{text}]",
            f"[{text}]",
            "null",
        ]
        return self.mostly([text, f"\n {text}\t"], invalid_payloads)

    def csv_text(self, header, records):
        def format_field(text):
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set(',"\r\n') or self.random() < 0.1
                else text
            )

        lines = [
            ",".join(
                map(
                    format_field, self.mostly([record], [record[1:], [*record, ""], []])
                )
            )
            for record in records
        ]
        text = self.choice(["\n", "\r\n"]).join(
            [self.choice(["", "\n"]) + ",".join(header), *lines]
        )
        suffix = self.choice(
            [
                "",
                "\n",
                "\r\n\r\n",
                '\nin"side,"quo"ted',
                '\nlast,"never\nclosed,',
                '\n""',
            ]
        )
        return self.mostly(
            [self.choice(["", "\N{BYTE ORDER MARK}"]) + text + suffix], [None, ""], 0.9
        )

    def data_file(self, file_id):
        site = self.choice([*SITES[3:], *(f"saved-{i}.example.org" for i in range(8))])
        name = self.choice(
            [
                "codes.csv",
                "published.csv",
                "ramz.json",
                "x_ramz_1.json",
                "x_ramz_2.json",
                "RAMZ.json",
                "ramz.json.bak",
            ]
        )
        if name == "codes.csv":
            content = self.csv_text(
                ["name", "code"],
                [[text, self.choice(["007", ""])] for text in self.some(TEXTS, 8)],
            )
        elif name == "published.csv":
            records = [self.choices(["", *TEXTS], k=14) for _ in range(8)]
            for fields in records:
                scores = {
                    year: self.choice([0, 220, 220.5, -1, 1e2, 99.75])
                    for year in self.some(YEARS, 6)
                }
                fields[PUBLISHED_FIELDS.index("historical_scores")] = (
                    self.json_text(scores) or ""
                )
            content = self.csv_text(PUBLISHED_FIELDS, records)
        else:
            content = self.json_text(
                [
                    self.link_fields(SITES[0]) | {"extra": 1}
                    for _ in range(self.randrange(6))
                ]
            )
        return data_file(file_id, name, content, site=site, created_at=self.time())

    def institution(self, institution_id):
        return dict(
            institution_id=institution_id,
            site=self.choice(SITES),
            university_id=self.randrange(9),
            university_name=self.choice([*NAMES, " "]),
            table_institution=self.choice([*NAMES, ""]),
            table_location=self.mostly(["North", " Far\xa0\n South"], MISSING_VALUES),
        )

    def image_path(self):
        return self.choice("abc") + self.choice(
            [".jpg", ".JPEG", ".png", ".gif", ".htm", "", ".jpg.txt"]
        )

    def enrichment(self, enrichment_id):
        def make_jobs():
            skills = self.some(["Excel", " excel\xa0", "ÉCRIT", "", None, "SQL"], 4)
            job = dict(
                demand_level=self.choice(["High", "high"]), skills_required=skills
            )
            return [
                job
                | dict(
                    job_title=title, average_salary=self.choice([900, 1500, 0, None])
                )
                for title in self.some("XYZ", 3)
            ]

        rates = ["87%", " 87 % ", "100", "0%", "100.5%", "-3%", "n/a", "87%%", "%", 87]
        salaries = {
            f"{level}_salary_average": self.choice([1000, 1800, 2500, 0, -5])
            for level in ("starting", "experienced")
        }
        shares = self.choice([[], [100], [60, 40], [60, None, 40], [50, 49]])
        payload = {
            **{
                name: [self.image_path() for _ in range(self.choice([0, 0, 1, 4]))]
                for name in IMAGE_LISTS
            },
            "employment_data": {
                **{
                    f"employment_rate_{months}_months": self.choice(rates)
                    for months in (6, 12, 24)
                },
                "employment_sectors": [
                    dict(sector=self.choice("PQR"), percentage=share)
                    for share in shares
                ],
                "salary_statistics": salaries
                | dict(data_year=self.choice([2021, 2023, 2024, 2025, None])),
            },
            "career_paths": {
                name: make_jobs()
                for name in (
                    "entry_level_positions",
                    "mid_level_positions",
                    "senior_positions",
                )
            },
            "location_details": {
                "city_profile": dict(
                    name=self.mostly(["North"], MISSING_VALUES, 0.6),
                    cost_of_living_index=70,
                )
            },
            "program_details": {
                "practical_training": dict(
                    internship_required=True, partner_companies=self.randrange(50)
                )
            },
            "last_updated": self.mostly(
                ["2024-07-31", "2024-08-01", "2026-01-01"],
                ["2025-02-30", "2025-1-5", "2025-01-05 "],
            ),
            "verification_status": "Verified" if enrichment_id % 9 else "verified",
        }
        program_key = dict(
            site=self.choice(SITES),
            ramz_code=self.mostly(CODES, [str(self.randrange(20000, 20500))], 0.6),
        )
        return (
            dict(
                enrichment_id=enrichment_id,
                payload=self.json_text(payload),
                received_at=self.time(),
            )
            | program_key
        )

    def posting(self, posting_id):
        boundary_months = [
            (2000, 1),
            (2023, 1),
            (2023, 4),
            (2024, 1),
            (2024, 4),
            (2024, 4),
            (2025, 1),
            (2025, 8),
        ]
        posted_at = datetime(*self.choice(boundary_months), 1, tzinfo=UTC) - timedelta(
            microseconds=self.choice([0, 0, 1])
        )
        return dict(
            posting_id=posting_id,
            job_title=["X", " x\xa0", "X", "Y", " ", None][posting_id % 6],
            sector=self.mostly(["P", " p\xa0", "Q", "Only advertised"], MISSING_VALUES),
            skills=self.mostly(
                [self.some(["Excel", " excel\xa0", "ÉCRIT", "", None, "SQL"], 4)],
                [None],
            ),
            governorate=self.mostly(["North", "South", " North"], MISSING_VALUES),
            salary=self.choice([900, 1000, 1700, 0, -1, None]),
            posted_at=self.mostly([posted_at], [None], 0.95),
        )

    def call_log(self, log_id):
        timestamp_pools = (
            ["2025-07-01 10:00:00", "2025-07-02 23:59:59"],
            ["2025-07-03", "2025-02-30 10:00:00", "2025-07-04T10:00:00"],
        )
        payload = {
            "timestamp": self.mostly(*timestamp_pools),
            "test_university": {
                field: self.choice([*NAMES, ""])
                for field in self.some(["table_institution", "institution"], 4)
            },
            **{
                service: dict(
                    success=self.choice([True, False, False, None, "true"]),
                    response_length=self.randrange(99),
                    response="An answer.",
                )
                for service in self.some(list(SERVICE_TASKS), 4)
            },
        }
        return dict(
            log_id=log_id, site=self.choice(SITES), payload=self.json_text(payload)
        )

    def asset(self, asset_id):
        images = [b"\xff\xd8\xff\xe0", b"\x89PNG\r\n\x1a\n.", b"GIF87a", b"GIF89a."]
        non_images = [
            None,
            b"",
            b"\xff\xd8",
            b"GIF88a",
            b" \r\n" * 999 + b"<!DocType HTML>\xff",
            b"<HTML>",
            b"\xa0<html>",
        ]
        content = self.mostly(images, non_images, 0.6)
        return dict(
            asset_id=asset_id,
            site=self.choice(SITES),
            path=self.image_path(),
            length=self.mostly([len(content or b"")], [None, 0, 10**10]),
            content=content,
            downloaded_at=datetime(2023, 8, 1, tzinfo=UTC)
            + timedelta(microseconds=self.choice([-1, 0, 10**12])),
        )

    def student(self, student_id):
        scores = [
            100.0,
            99.985,
            99.995,
            98.135,
            93.46,
            0.0,
            220.0,
            round(self.uniform(90, 112), 3),
        ]
        return dict(
            student_id=student_id,
            site=self.choice(SITES),
            bac_value=self.mostly(["1", "2", "10"], [None, "77"], 0.9),
            score=self.mostly(
                scores, [None, -0.001, 220.001, float("nan"), float("inf")], 0.9
            ),
            governorate=self.mostly(["North", "South"], MISSING_VALUES),
            preferred_field=self.mostly(["Law", "Art"], MISSING_VALUES, 0.6),
        )
