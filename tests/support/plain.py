"""Brute-force Python reference implementations for jobs that SQL cannot express. Each is named after its job."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from statistics import fmean

from prospectra.registry import get_reference_sql
from prospectra.schemas import LINK_FIELDS, OFFERING_KEY, PAGE_FIELDS, PUBLISHED_FIELDS
from tests.support.plain_web import (
    get_query_param,
    get_id_param,
    resolve_url,
    parse_html,
)
from tests.support.site import FIELD_LABELS, KNOWN_CODES, SEARCH_PARAMS, SEARCH_PATHS
from tests.support.tables import detail_url, run_sql, table_rows

VERSIONS = {}


def version(function):
    VERSIONS[function.__name__] = cache(lambda data: list(function(data)))
    return VERSIONS[function.__name__]


def select_fields(row, *names):
    return {name: row[name] for name in names}


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def add_positions(rows):
    return [row | {"position": position} for position, row in enumerate(rows, 1)]


def has_value(text):
    return (text or "").strip() not in ("", "-")


def name_key(name):
    return re.sub("[آأإ]", "ا", re.sub("\\s|\N{ARABIC TATWEEL}", "", name)).replace(
        "ى", "ي"
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@cache
def sql_rows(data, name):
    return run_sql(data, get_reference_sql(name)).to_pylist()


@cache
def captures(data):
    sorted_responses = sorted(
        table_rows(data, "responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    return {(row["url"], row["method"], row["params"]): row for row in sorted_responses}


def get_current_capture(data, url, method="GET", params=None):
    return captures(data).get(
        (url, method, params), {"status": None, "error": None, "body": None}
    )


def get_served_body(capture):
    return capture["body"] if capture["status"] == 200 else None


def sites(data):
    return {row["site"] for row in table_rows(data, "responses")}


@cache
def served(data):
    pages = {
        row["response_id"]: row
        for row in table_rows(data, "responses")
        if get_served_body(row) is not None
    }
    return [(page, parse_html(page["body"])) for page in pages.values()]


def get_archived_pages(data):
    return {row["raw_id"]: row for row in table_rows(data, "raw_pages")}.values()


def find_logic_scripts(root):
    return [
        i
        for i, script in enumerate(root.all("script"), 1)
        if re.search("function|submit", script.content())
    ]


def count_elements(root):
    return {f"n_{tag}s": len(root.all(tag)) for tag in ("form", "table", "select")}


@version
def page_tag_census(data):
    return [
        select_fields(page, "response_id", "url") | count_elements(root)
        for page, root in served(data)
    ]


@version
def script_keyword_flags(data):
    for page, root in served(data):
        flagged = find_logic_scripts(root)
        counts = {"n_scripts": len(root.all("script")), "n_flagged": len(flagged)}
        yield select_fields(page, "response_id") | counts | {
            "flagged_positions": ",".join(map(str, flagged))
        }


@version
def links_matching(data):
    for page, root in served(data):
        matches = [
            anchor for anchor in root.all("a") if "ar/" in anchor.get("href", "")
        ]
        base_row = select_fields(page, "response_id") | {"n_matching": len(matches)}
        yield from add_positions(
            base_row | {"href": anchor.get("href"), "link_text": anchor.text()[:50]}
            for anchor in matches[:5]
        )


@version
def resolve_links(data):
    for page, root in served(data):
        for position, href in enumerate(root.hrefs(), 1):
            url = resolve_url(page["url"], href.strip()).partition("#")[0]
            url = url if url.lower().startswith(("http:", "https:")) else None
            yield select_fields(page, "response_id") | dict(
                position=position,
                href=href,
                url=url,
                id_param=url and get_id_param(url),
            )


@version
def form_inventory(data):
    for page, root in served(data):
        for form_position, form in enumerate(root.all("form"), 1):
            row = select_fields(page, "response_id") | dict(
                form_position=form_position, control_position=0
            )
            row |= dict(
                action=form.get("action", "No action"), method=form.get("method", "GET")
            )
            row |= dict.fromkeys(
                ["control_name", "control_type", "n_options", "first_options"]
            )
            controls = form.all("input", "select", "button")
            yield from (
                [row]
                if not controls
                else (
                    row | _parse_form_control(i, control)
                    for i, control in enumerate(controls, 1)
                )
            )


def _parse_form_control(position, control):
    row = dict(control_position=position, control_name=control.get("name", "No name"))
    if control.tag == "select":
        options = [
            f"{option.get('value', 'No value')}: {option.text()}"
            for option in control.all("option")
        ]
        row |= dict(n_options=len(options), first_options=" | ".join(options[:3]))
    return row | dict(control_type=control.get("type", control.tag))


@version
def audit_site_structure(data):
    for site in sites(data):
        for path in (
            "/index.php",
            "/ar/",
            "/ar/index.php",
            "/ar/dynamique/",
            "/ar/dynamique/index.php",
        ):
            capture = get_current_capture(data, f"https://{site}{path}")
            root = parse_html(capture["body"])
            counts = count_elements(root) | dict(
                n_scripts=len(root.all("script")),
                n_logic_scripts=len(find_logic_scripts(root)),
            )
            counts["n_arabic_links"] = sum("ar/" in href for href in root.hrefs())
            row = dict(site=site, path=path, captured="url" in capture) | select_fields(
                capture, "status", "error"
            )
            yield row | (
                dict.fromkeys(counts) if get_served_body(capture) is None else counts
            )


@version
def link_depths(data):
    responses = (get_current_capture(data, url) for url, _, _ in captures(data))
    pages = {
        page["url"]: page for page in responses if get_served_body(page) is not None
    }
    anchors = group_rows(resolve_links(data), "response_id")
    targets = {
        url: {anchor["url"] for anchor in anchors[page["response_id"]]} - {url}
        for url, page in pages.items()
    }
    inbound = Counter(
        target for page_targets in targets.values() for target in page_targets
    )
    depths, frontier = {}, {
        url for url, page in pages.items() if url == f"https://{page['site']}/index.php"
    }
    while frontier:
        depths |= dict.fromkeys(frontier, max(depths.values(), default=-1) + 1)
        frontier = {
            target
            for url in frontier
            for target in targets[url]
            if target in pages and target not in depths
        }
    return [
        select_fields(page, "url", "site")
        | dict(depth=depths.get(url), n_inbound=inbound[url])
        for url, page in pages.items()
    ]


def parse_home_page(data, site):
    return parse_html(
        get_served_body(get_current_capture(data, f"https://{site}/index.php"))
    )


@version
def select_options(data):
    for site in sites(data):
        for select_position, select in enumerate(
            parse_home_page(data, site).all("select"), 1
        ):
            for option_position, option in enumerate(select.all("option"), 1):
                key_fields = dict(
                    site=site,
                    select_position=select_position,
                    option_position=option_position,
                )
                yield key_fields | dict(
                    select_name=select.get("name"),
                    value=option.get("value"),
                    text=option.text(),
                )


@version
def track_options(data):
    for options in group_rows(select_options(data), "site").values():
        valid_options = [
            opt
            for opt in options
            if opt["value"] not in (None, "", "0")
            and opt["text"]
            and "إختر" not in opt["text"]
        ]
        unique_options = [
            group[0] for group in group_rows(valid_options, "value").values()
        ]
        yield from add_positions(
            select_fields(opt, "site", "select_name")
            | dict(bac_value=opt["value"], bac_text=opt["text"])
            for opt in unique_options
        )


@version
def link_candidates(data):
    def extract_popup_targets(node, js_call):
        matches = (
            re.search(r'"([^"]*filiere\.php[^"]*)"', href)
            for href in node.hrefs()
            if js_call in href
        )
        return [match[1] for match in matches if match]

    for page, root in served(data):
        if page["params"] is None:
            continue
        candidates = [
            ("popup", None, target)
            for target in extract_popup_targets(root, "javascript:PopupCentrer")
        ]
        for cell in root.all("td"):
            codes = [
                word
                for word in re.split(r"\W+", cell.text())
                if word.isdecimal() and len(word) in (5, 6)
            ]
            candidates += [
                ("cell", code, target)
                for code in codes[:1]
                for target in extract_popup_targets(cell, "PopupCentrer")
            ]
        direct_hrefs = (
            href for href in root.hrefs() if not href.lower().startswith("javascript:")
        )
        candidates += [
            ("direct", None, href)
            for href in direct_hrefs
            if "filiere.php" in href and "id=" in href
        ]
        rows = []
        for found_by, code, target in candidates:
            url = resolve_url(f"https://{page['site']}", target)
            if ramz_id := get_id_param(url) or code:
                rows.append(
                    dict(
                        found_by=found_by,
                        ramz_code=code or ramz_id[-5:],
                        ramz_id=ramz_id,
                        url=url,
                    )
                )
        yield from add_positions(
            select_fields(page, "response_id") | row for row in rows
        )


@version
def harvest_links(data):
    candidates = group_rows(link_candidates(data), "response_id")
    for page, _ in served(data):
        metadata = dict(
            site=page["site"], bac_value=get_query_param(page["params"] or "", "nbac")
        )
        yield from add_positions(
            group[0] | metadata
            for group in group_rows(
                candidates[page["response_id"]], "ramz_code"
            ).values()
        )


@version
def endpoint_fallback(data):
    links_by_response = group_rows(harvest_links(data), "response_id")
    for track in track_options(data):
        site, params = track["site"], f"nbac={track['bac_value']}&univ=&inst=&spec="
        action = next(
            (form.get("action") for form in parse_home_page(data, site).all("form")),
            None,
        )
        endpoint_results = []
        for rank, path in enumerate([action, *SEARCH_PATHS]):
            url = path and resolve_url(f"https://{site}", path)
            response = get_current_capture(data, url, "GET", params)
            if response["status"] not in (None, 200):
                response = get_current_capture(data, url, "POST", params)
            metadata = dict(
                track_position=track["position"],
                endpoint_rank=rank,
                method=response.get("method"),
            )
            metadata |= select_fields(track, "site", "bac_value", "bac_text")
            links = links_by_response[response.get("response_id")]
            endpoint_results.append(
                [
                    metadata
                    | select_fields(link, "ramz_code", "position", "ramz_id", "url")
                    for link in links
                ]
            )
        yield from next(filter(None, endpoint_results), [])


def get_link_sources(data):
    """Yield (site, links by source, preferred source) for each site that has links."""
    links_by_source = {
        "form": sorted(
            endpoint_fallback(data),
            key=lambda link: (link["track_position"], link["position"]),
        ),
        "pattern": sorted(
            sql_rows(data, "discover_links_by_pattern"),
            key=lambda link: (link["bac_value"], link["ramz_code"]),
        ),
        "saved": sorted(
            sql_rows(data, "latest_snapshot"), key=lambda link: link["position"]
        ),
    }
    for site in {link["site"] for links in links_by_source.values() for link in links}:
        site_links = {
            source: [link for link in links if link["site"] == site]
            for source, links in links_by_source.items()
        }
        source_priority = ["form"] * (len(site_links["form"]) >= 100) + [
            "pattern",
            "form",
            "saved",
        ]
        yield site, site_links, next(
            source for source in source_priority if site_links[source]
        )


@version
def source_fallback(data):
    for site, links_by_source, source in get_link_sources(data):
        yield dict(site=site, source=source) | {
            f"n_{name}": len(links) for name, links in links_by_source.items()
        }


@version
def collect_links(data):
    for _, links_by_source, source in get_link_sources(data):
        yield from add_positions(
            select_fields(link, "site", *LINK_FIELDS) | {"source": source}
            for link in links_by_source[source]
        )


@version
def pending_requests(data):
    def is_captured(request):
        return request[1:] in captures(data)

    def find_first_missing_or_successful(requests, has_succeeded):
        match = next(
            (
                req
                for req in requests
                if not is_captured(req)
                or has_succeeded(get_current_capture(data, *req[1:]))
            ),
            None,
        )
        return {match} if match else set()

    def generate_search_requests(site, params):
        action = next(
            (form.get("action") for form in parse_home_page(data, site).all("form")),
            None,
        )
        for url in (
            resolve_url(f"https://{site}", path)
            for path in (action, *SEARCH_PATHS)
            if path
        ):
            yield site, url, "GET", params
            if get_current_capture(data, url, "GET", params)["status"] not in (
                None,
                200,
            ):
                yield site, url, "POST", params

    requests_by_purpose = defaultdict(set)
    links_by_response = group_rows(harvest_links(data), "response_id")
    for site in sites(data) | {file["site"] for file in table_rows(data, "data_files")}:
        requests_by_purpose["home"].add(
            (site, f"https://{site}/index.php", "GET", None)
        )
        for track, code in product(table_rows(data, "bac_tracks"), KNOWN_CODES):
            urls = (
                detail_url(prefix + code, site)
                for prefix in (track["prefix"], "", track["bac_value"])
            )
            requests_by_purpose["probe"] |= find_first_missing_or_successful(
                ((site, url, "HEAD", None) for url in urls),
                lambda capture: capture["status"] == 200,
            )
    for track in track_options(data):
        attempts = generate_search_requests(
            track["site"], SEARCH_PARAMS % track["bac_value"]
        )
        requests_by_purpose["search"] |= find_first_missing_or_successful(
            attempts, lambda capture: capture["response_id"] in links_by_response
        )
    requests_by_purpose["detail"] = {
        (link["site"], link["url"], "GET", None)
        for link in collect_links(data)
        if "://" in (link["url"] or "")
    }
    for purpose, requests in requests_by_purpose.items():
        missing = (request for request in requests if not is_captured(request))
        yield from (
            dict(zip(("site", "url", "method", "params"), request), purpose=purpose)
            for request in missing
        )


@version
def expand_until_stable(data):
    round_by_link = {}
    frontier = {
        (row["site"], row["bac_value"], row["ramz_id"])
        for row in sql_rows(data, "discover_links_by_pattern")
    }
    while frontier:
        round_by_link |= dict.fromkeys(
            frontier, max(round_by_link.values(), default=-1) + 1
        )
        ranges = {
            (site, track, ramz_id[:-5], int(ramz_id[-5:-2] + "01"))
            for site, track, ramz_id in frontier
        }
        frontier = {
            (site, track, f"{prefix}{code}")
            for site, track, prefix, start in ranges
            for code in range(start, min(start + 1000, 100_000))
            if get_current_capture(data, detail_url(f"{prefix}{code}", site), "HEAD")[
                "status"
            ]
            == 200
        }.difference(round_by_link)
    for (site, track, ramz_id), found_round in round_by_link.items():
        link = dict(site=site, bac_value=track, ramz_id=ramz_id, ramz_code=ramz_id[-5:])
        yield link | dict(url=detail_url(ramz_id, site), found_round=found_round)


def extract_table_cells(html):
    tables = [
        table
        for table in parse_html(html).all("table")
        if "table" in table.get("class", "").split()
    ]
    rows = [row.all("td") for table in tables[:1] for row in table.all("tr")]
    return add_positions(
        {"label": cells[0].text(), "value": cells[1].text()}
        for cells in rows
        if len(cells) > 1
    )


def match_field_label(label, normalize=str):
    return next(
        (
            field
            for field, phrase in FIELD_LABELS.items()
            if normalize(phrase) in normalize(label)
        ),
        None,
    )


def parse_contact(value):
    institution, *tokens = re.split(r"(العنوان|الهاتف)\s*:", value)
    text_by_label = dict(reversed(list(zip(tokens[::2], tokens[1::2]))))
    raw_fields = {
        "institution": institution,
        "address": text_by_label.get("العنوان", ""),
        "phone": text_by_label.get("الهاتف", ""),
    }
    return {
        field: re.split("[\r\n]", text)[0].strip() for field, text in raw_fields.items()
    }


def extract_year_scores(html):
    matches = [
        re.findall(r"(20\d\d)\D*(\d+(?:\.\d+)?)", script.content())
        for script in parse_html(html).all("script")
    ]
    return {
        year: score for pairs in matches for year, score in pairs if len(score) >= 3
    }


def parse_detail_page(link, html):
    """Parse a detail page into (reject reason, record). The reason is None for a valid page."""
    link = link or dict.fromkeys(LINK_FIELDS)
    record = dict(
        ramz_code=link["ramz_code"], ramz_url=link["url"], bac_type=link["bac_text"]
    )
    if reason := (
        "no_html" if not html else "bad_link" if None in record.values() else None
    ):
        return reason, record | dict.fromkeys([*PAGE_FIELDS, "score_history"])
    record |= dict.fromkeys(PAGE_FIELDS, "")
    for row in extract_table_cells(html):
        field = match_field_label(row["label"])
        values = (
            parse_contact(row["value"])
            if field == "institution"
            else {field: row["value"]}
        )
        record |= {name: value for name, value in values.items() if name and value}
    return None, record | {
        "score_history": ";".join(
            map("=".join, sorted(extract_year_scores(html).items()))
        )
    }


@version
def label_value_rows(data):
    return [
        select_fields(page, "raw_id") | row
        for page in get_archived_pages(data)
        for row in extract_table_cells(page["html_content"])
    ]


@version
def split_contact_block(data):
    cells = (
        row
        for row in label_value_rows(data)
        if row["value"] and match_field_label(row["label"]) == "institution"
    )
    return [
        select_fields(row, "raw_id", "position") | parse_contact(row["value"])
        for row in cells
    ]


@version
def script_year_scores(data):
    for page in get_archived_pages(data):
        for year, score in extract_year_scores(page["html_content"]).items():
            yield dict(raw_id=page["raw_id"], score_year=year, score=score)


@version
def unmatched_labels(data):
    rows = [
        page | row
        for page in get_archived_pages(data)
        for row in extract_table_cells(page["html_content"])
    ]
    unmatched = [
        row
        for row in rows
        if row["label"] and row["value"] and not match_field_label(row["label"])
    ]
    for (site, label), group in group_rows(unmatched, "site", "label").items():
        run_ids = [row["run_id"] for row in group]
        stats = dict(
            n_rows=len(group),
            n_pages=len(group_rows(group, "raw_id")),
            first_run_id=min(run_ids),
            last_run_id=max(run_ids),
        )
        yield dict(
            site=site, label=label, likely_field=match_field_label(label, name_key)
        ) | stats


@version
def parse_pages(data):
    for page in get_archived_pages(data):
        reason, record = parse_detail_page(page["ramz_info"], page["html_content"])
        yield dict(raw_id=page["raw_id"], reject_reason=reason) | record


@version
def incremental_parse(data):
    return parse_pages(data)


@version
def top_universities_from_pages(data):
    programmes = [
        key
        for key in group_rows(
            table_rows(data, "ramz_links"), "url", "ramz_code", "bac_text"
        )
        if None not in key
    ]
    bodies = filter(
        None,
        (get_served_body(get_current_capture(data, url)) for url, _, _ in programmes),
    )
    counts = Counter(
        parse_detail_page(dict.fromkeys(LINK_FIELDS, ""), body)[1]["university"]
        for body in bodies
    )
    top_names = sorted(counts, key=lambda name: (-counts[name], name))[:10]
    return [
        row
        for row in add_positions(
            dict(university=name, n_programs=counts[name]) for name in top_names
        )
        if row["university"]
    ]


@version
def scrape_to_catalogue(data):
    for link in collect_links(data):
        body = get_served_body(get_current_capture(data, link["url"]))
        reason, record = parse_detail_page(link, body)
        outcome = "fetch_failed" if body is None else "rejected" if reason else "parsed"
        yield select_fields(link, "site", "position", "source") | {
            "outcome": outcome
        } | record


@version
def upsert_catalogue(data):
    versions = [
        row
        | dict(
            rank=(row["run_id"], 0, row["record_id"]),
            n_scores=len(row["score_history"] or []),
        )
        for row in table_rows(data, "detail_records")
    ]
    for page in get_archived_pages(data):
        reason, record = parse_detail_page(page["ramz_info"], page["html_content"])
        if not reason:
            n_scores = len(extract_year_scores(page["html_content"]))
            versions.append(
                page
                | record
                | dict(rank=(page["run_id"], 1, page["raw_id"]), n_scores=n_scores)
            )
    for group in group_rows(versions, *OFFERING_KEY).values():
        latest = max(group, key=lambda row: row["rank"])
        action = (
            "kept"
            if "record_id" in latest
            else "updated" if "record_id" in group[0] else "inserted"
        )
        yield select_fields(
            latest, *OFFERING_KEY, "run_id", "ramz_url", *PAGE_FIELDS, "n_scores"
        ) | {"action": action}


def read_csv_rows(data, file_name):
    for file in table_rows(data, "data_files"):
        if file["file_name"] == file_name and file["content"]:
            lines = io.StringIO(
                file["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
            )
            _, *records = list(filter(None, csv.reader(lines))) or [[]]
            yield from add_positions(file | {"fields": fields} for fields in records)


@version
def read_code_lists(data):
    for row in read_csv_rows(data, "codes.csv"):
        name, code = (
            row["fields"] if (well_formed := len(row["fields"]) == 2) else (None, None)
        )
        yield select_fields(row, "file_id", "position", "site") | dict(
            well_formed=well_formed, program_name=name, program_code=code
        )


@version
def read_published_csv(data):
    for row in read_csv_rows(data, "published.csv"):
        well_formed = len(row["fields"]) == 14
        fields = dict(
            zip(PUBLISHED_FIELDS, row["fields"] if well_formed else [None] * 14)
        )
        try:
            scores = json.loads(
                fields.pop("historical_scores") or "", parse_constant=int
            )
        except ValueError:
            scores = None
        stats = dict(
            row_state="bad_scores" if well_formed else "malformed",
            n_scores=None,
            n_valid=None,
            mean_score=None,
        )
        if isinstance(scores, dict):
            yearly_scores = (scores.get(str(year)) for year in range(2011, 2025))
            valid = [
                score
                for score in yearly_scores
                if type(score) in (int, float) and 0 <= score <= 220
            ]
            stats = dict(
                row_state="ok",
                n_scores=len(scores),
                n_valid=len(valid),
                mean_score=fmean(valid) if valid else None,
            )
        yield select_fields(row, "file_id", "position") | fields | stats


def group_by_institution_spelling(data):
    return group_rows(
        (
            row
            for row in table_rows(data, "detail_records")
            if has_value(row["institution"])
        ),
        "site",
        "institution",
    )


@version
def approx_name_matches(data):
    institutions_by_site = group_rows(table_rows(data, "institutions"), "site")
    for site, name in group_by_institution_spelling(data):
        distances = {
            row["institution_id"]: edit_distance(
                name_key(name), name_key(row["table_institution"])
            )
            for row in institutions_by_site[site]
        }
        for institution_id, distance in distances.items():
            if distance <= 2 and 0 not in distances.values():
                yield dict(
                    site=site,
                    institution=name,
                    institution_id=institution_id,
                    distance=distance,
                )


@version
def institution_clusters(data):
    rows_by_name = group_by_institution_spelling(data)
    clusters = []
    for (site, name), rows in rows_by_name.items():
        phones = (re.sub("[^0-9]", "", row["phone"] or "") for row in rows)
        match_keys = {(site, "name", name_key(name))} | {
            (site, "phone", phone) for phone in phones if len(phone) >= 8
        }
        members = [(site, name)]
        for cluster in [
            candidate for candidate in clusters if candidate[0] & match_keys
        ]:
            clusters.remove(cluster)
            match_keys, members = match_keys | cluster[0], members + cluster[1]
        clusters.append((match_keys, members))
    for _, members in clusters:
        cluster_id = min(
            row["record_id"] for member in members for row in rows_by_name[member]
        )
        canonical = min(
            members, key=lambda member: (-len(rows_by_name[member]), member)
        )[1]
        for site, name in members:
            member_row = dict(
                site=site, institution=name, n_records=len(rows_by_name[site, name])
            )
            yield member_row | dict(
                cluster_id=cluster_id, n_names=len(members), canonical_name=canonical
            )
