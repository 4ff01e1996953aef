"""Helpers for building test rows and small input tables. All sites and names are fictional."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from prospectra.schemas import TABLE_SCHEMAS
from tests.support.site import FIELD_LABELS

SITE = "a.example.org"
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
RUN_IDS = ["20250301_000000", "20250401_000000", "20250501_000000", "20250601_000000"]


def write_tables(data_dir, files_per_table=1, **rows):
    """Write every input table as Parquet. Tables not given in `rows` are written empty."""
    for name in TABLE_SCHEMAS:
        for part in range(files_per_table):
            add_parquet_file(data_dir, name, rows.get(name, [])[part::files_per_table])
    return str(data_dir)


def add_parquet_file(data_dir, name, rows):
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_table_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


@cache
def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(sql))


def timestamp_at(hours):
    return START_TIME + timedelta(hours=hours)


def detail_url(ramz_id, site=SITE):
    return f"https://{site}/ar/dynamique/filiere.php?id={ramz_id}"


def detail_page(script="", **fields):
    rows = "".join(
        f"<tr><td>{FIELD_LABELS[name]}</td><td>{value}</td></tr>"
        for name, value in fields.items()
    )
    return f'<table class="table">{rows}</table><script>{script}</script>'


def link_fields(code, track="1", site=SITE):
    ramz_id = track + code
    return dict(
        ramz_code=code,
        ramz_id=ramz_id,
        url=detail_url(ramz_id, site),
        bac_value=track,
        bac_text=f"T{track}",
    )


def link(link_id, code="10101", track="1", site=SITE, **changes):
    return (
        dict(link_id=link_id, site=site, run_id=RUN_IDS[0], collected_at=START_TIME)
        | link_fields(code, track, site)
        | changes
    )


def make_response(response_id, url, body=None, **changes):
    defaults = dict(site=SITE, method="GET", status=200, fetched_at=START_TIME)
    return dict(response_id=response_id, url=url, body=body) | defaults | changes


def raw_page(raw_id, html, code="10101", **changes):
    defaults = dict(
        site=SITE, run_id=RUN_IDS[0], ramz_info=link_fields(code), scraped_at=START_TIME
    )
    return dict(raw_id=raw_id, html_content=html) | defaults | changes


def record(record_id, code=None, cutoff=None, **changes):
    code = code or str(10000 + record_id)
    defaults = dict(
        site=SITE,
        run_id=RUN_IDS[0],
        bac_type="T1",
        extraction_timestamp="2025-03-01T00:00:00",
    )
    fields = dict(
        record_id=record_id,
        ramz_code=code,
        ramz_url=detail_url(f"1{code}"),
        last_oriented_score_2024=cutoff,
    )
    return defaults | fields | changes


def data_file(file_id, name, content, **changes):
    return (
        dict(
            file_id=file_id,
            site=SITE,
            file_name=name,
            content=content,
            created_at=START_TIME,
        )
        | changes
    )


def make_enrichment_document(enrichment_id, payload, code=None, **changes):
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    code = code or str(10000 + enrichment_id)
    return (
        dict(
            enrichment_id=enrichment_id,
            site=SITE,
            ramz_code=code,
            payload=text,
            received_at=START_TIME,
        )
        | changes
    )


def posting(posting_id, iso_date, sector=None, **changes):
    posted_at = iso_date and datetime.fromisoformat(iso_date).replace(tzinfo=UTC)
    return dict(posting_id=posting_id, sector=sector, posted_at=posted_at) | changes
