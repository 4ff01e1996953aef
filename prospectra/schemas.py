"""Field lists and schemas for the input tables and their embedded JSON documents."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
FLAG = BooleanType()
TIME = TimestampType()

LINK_FIELDS = ("ramz_code", "ramz_id", "url", "bac_value", "bac_text")
PAGE_FIELDS = (
    "university",
    "governorate",
    "institution",
    "address",
    "phone",
    "specialization",
    "training_field",
    "specializations",
    "measure",
    "capacity_2025",
    "requires_test",
    "geographic_distribution",
    "conditions",
    "study_duration",
    "last_oriented_score_2024",
)
CONTENT_FIELDS = ("ramz_code", "ramz_url", "bac_type", *PAGE_FIELDS)
RECORD_FIELDS = (*CONTENT_FIELDS, "score_history", "extraction_timestamp")
PUBLISHED_FIELDS = (
    "ramz_code",
    "ramz_id",
    "ramz_link",
    "university_id",
    "university_name",
    "bac_type_id",
    "bac_type_name",
    "field_of_study",
    "historical_scores",
    "seven_percent",
    "table_criteria",
    "table_institution",
    "table_location",
    "table_specialization",
)
IMAGE_LISTS = ("university_images", "institution_images", "specialization_images")
DOCUMENT_SECTIONS = (
    "employment_data",
    "career_paths",
    "location_details",
    "program_details",
)

# Composite keys for a site's scrape run, a site's programme, and an offering (a programme for one track).
RUN_KEY = ("site", "run_id")
PROGRAMME_KEY = ("site", "ramz_code")
OFFERING_KEY = ("site", "ramz_code", "bac_type")


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


LINK_SCHEMA = _struct(**_string_fields(*LINK_FIELDS))

TABLE_SCHEMAS = {
    "responses": _struct(
        response_id=LONG,
        **_string_fields("site", "url", "method", "params"),
        status=IntegerType(),
        **_string_fields("error", "body"),
        fetched_at=TIME,
    ),
    "ramz_links": _struct(
        link_id=LONG, **_string_fields(*RUN_KEY, *LINK_FIELDS), collected_at=TIME
    ),
    "raw_pages": _struct(
        raw_id=LONG,
        **_string_fields(*RUN_KEY),
        ramz_info=LINK_SCHEMA,
        html_content=TEXT,
        scraped_at=TIME,
    ),
    "detail_records": _struct(
        record_id=LONG,
        **_string_fields(*RUN_KEY, *CONTENT_FIELDS),
        score_history=MapType(TEXT, TEXT),
        extraction_timestamp=TEXT,
    ),
    "data_files": _struct(
        file_id=LONG, **_string_fields("site", "file_name", "content"), created_at=TIME
    ),
    "institutions": _struct(
        institution_id=LONG,
        site=TEXT,
        university_id=LONG,
        **_string_fields("university_name", "table_institution", "table_location"),
    ),
    "enrichments": _struct(
        enrichment_id=LONG,
        **_string_fields(*PROGRAMME_KEY, "payload"),
        received_at=TIME,
    ),
    "call_logs": _struct(log_id=LONG, **_string_fields("site", "payload")),
    "assets": _struct(
        asset_id=LONG,
        site=TEXT,
        path=TEXT,
        length=LONG,
        content=BinaryType(),
        downloaded_at=TIME,
    ),
    "student_profiles": _struct(
        student_id=LONG,
        **_string_fields("site", "bac_value"),
        score=DoubleType(),
        **_string_fields("governorate", "preferred_field"),
    ),
    "job_postings": _struct(
        posting_id=LONG,
        **_string_fields("sector", "job_title"),
        skills=ArrayType(TEXT),
        governorate=TEXT,
        salary=LONG,
        posted_at=TIME,
    ),
    "bac_tracks": _struct(**_string_fields("bac_value", "bac_text", "prefix")),
    "program_codes": _struct(**_string_fields("program_code", "program_name")),
}

_LATER_POSITIONS_TYPE = ArrayType(
    _struct(job_title=TEXT, average_salary=LONG, experience_required=TEXT)
)

ENRICHMENT_DOCUMENT_SCHEMA = _struct(
    **dict.fromkeys(IMAGE_LISTS, ArrayType(TEXT)),
    employment_data=_struct(
        **_string_fields(
            "employment_rate_6_months",
            "employment_rate_12_months",
            "employment_rate_24_months",
        ),
        employment_sectors=ArrayType(_struct(sector=TEXT, percentage=LONG)),
        salary_statistics=_struct(
            starting_salary_min=LONG,
            starting_salary_max=LONG,
            starting_salary_average=LONG,
            experienced_salary_average=LONG,
            currency=TEXT,
            data_year=LONG,
        ),
    ),
    career_paths=_struct(
        entry_level_positions=ArrayType(
            _struct(
                job_title=TEXT,
                average_salary=LONG,
                demand_level=TEXT,
                skills_required=ArrayType(TEXT),
            )
        ),
        mid_level_positions=_LATER_POSITIONS_TYPE,
        senior_positions=_LATER_POSITIONS_TYPE,
    ),
    location_details=_struct(
        city_profile=_struct(name=TEXT, population=LONG, cost_of_living_index=LONG)
    ),
    program_details=_struct(
        total_credits=LONG,
        practical_training=_struct(internship_required=FLAG, partner_companies=LONG),
    ),
    **_string_fields("last_updated", "verification_status"),
)

# Maps each service name in the call logs to its enrichment task.
SERVICE_TASKS = {
    "image_search": "images",
    "web_search": "web",
    "gemini_analysis": "description",
    "gemini_search_grounding": "description",
    "university_image_search": "images",
    "institution_image_search": "images",
}

_CALL_SCHEMA = _struct(
    success=FLAG,
    has_grounding=FLAG,
    response_length=LONG,
    **_string_fields("response", "response_preview"),
)

# Superset of both log formats, which use different institution field names and call different services.
CALL_LOG_SCHEMA = _struct(
    timestamp=TEXT,
    test_university=_struct(**_string_fields("table_institution", "institution")),
    **dict.fromkeys(SERVICE_TASKS, _CALL_SCHEMA),
)
