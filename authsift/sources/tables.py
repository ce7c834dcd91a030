"""Schemas and loaders for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "auth_events": (
        "record_id bigint, event_time timestamp, event_id int, event_type string, username string, "
        "ip string, status string, raw_event string, received_at timestamp"
    ),
    "event_messages": "message_id bigint, received_at timestamp, xml_text string",
    "log_files": "file_id bigint, file_path string, modified_at timestamp, file_text string",
    "log_file_changes": "change_id bigint, file_path string, changed_at timestamp, removed boolean, file_text string",
    "log_blobs": "blob_id bigint, file_path string, file_bytes binary",
    "large_log_pieces": "piece_id bigint, file_id bigint, piece_no int, piece_text string",
    "extract_files": "extract_id bigint, file_path string, csv_text string",
    "geo_prefixes": (
        "list_pos bigint, ip_prefix string, country string, region string, city string, lat double, lon double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "auth_events")


def load_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "geo_prefixes")
