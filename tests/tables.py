"""Small input tables made up for a test."""

from __future__ import annotations

from pyspark.sql import SparkSession

SCHEMAS = {
    "source_records": "record_id long, source string, format string, fetched_at timestamp, body string",
    "xml_pages": "page_id long, provider string, request_url string, fetched_at timestamp, status_code int, encoding string, body string",
    "json_pages": "page_id long, provider string, request_url string, fetched_at timestamp, status_code int, body string",
    "providers": """short_name string, long_name string, url string, base_url string, file_format string, set_rule string,
        approved_sets array<string>, property_list array<string>, timezone_granularity boolean, use_doi boolean,
        window_start_shift_days int, window_end_shift_days int""",
    "triples": "s string, p string, o string, o_is_uri boolean",
    "push_feed": "feed_id long, received_at timestamp, source string, doc_id string, status string, json_data string",
    "catalog_pages": "page_id long, url string, fetched_at timestamp, status_code int, body string",
    "grant_archives": "archive_id long, url string, fetched_at timestamp, content binary",
    "deliveries": """seq long, source string, doc_id string, filetype string, doc string,
        timestamps map<string,timestamp>, provider_updated_at timestamp""",
}


def write_tables(spark: SparkSession, folder, **tables: list[tuple]) -> str:
    """Write each table's rows below ``folder`` as the jobs expect them; returns the folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def provider(name: str, file_format: str) -> tuple:
    """A provider without gates."""
    return (name, name, "", "", file_format, None, None, [], False, False, 1, 0)
