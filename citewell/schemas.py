"""Explicit schemas for the input tables. Schemas are never inferred, so empty inputs need no special handling."""

TOPIC_SCHEMA = (
    "struct<domain: struct<id: string, display_name: string>,"
    " field: struct<display_name: string>, subfield: struct<display_name: string>>"
)

# The fields of a work that the daily ingestion retains.
RECORD_TYPES = {
    "id": "string",
    "display_name": "string",
    "doi": "string",
    "publication_date": "date",
    "primary_topic": TOPIC_SCHEMA,
    "referenced_works": "array<string>",
    "fwci": "double",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

INPUT_SCHEMAS = {
    "works": f"""
        {RECORD_SCHEMA}, type string, is_oa boolean, cited_by_count bigint,
        counts_by_year array<struct<year: int, cited_by_count: int>>,
        keywords array<struct<display_name: string>>,
        authorships array<struct<author: struct<id: string, display_name: string>>>,
        lang string, indexed_at timestamp""",
    "landed_works": f"record_id bigint, execution_date date, {RECORD_SCHEMA}",
    "day_files": """
        upload_id bigint, execution_date date, file_name string, file_date date, body string""",
    "detail_replies": """
        reply_id bigint, work_url string, fetched_at timestamp, http_status int, body string""",
    "selections": """
        selection_id bigint, user_id string, channel_id string, answer string,
        selected_at timestamp, received_at timestamp""",
    "job_runs": "run_id bigint, execution_date date, started_at timestamp",
    "field_domains": "line_no bigint, field string, domain string",
    "stop_words": "word string, kind string",
    "search_keywords": "search_id bigint, keyword string",
    "word_forms": "form string, base string",
}
