"""Parse, validate and audit the station information and station status JSON feeds.

Each landed document has a `doc_id`, a poll time (`extracted_at`) and a response body (`payload`).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.calendar import from_epoch, timestamp_literal
from spokeline.functions.numbers import parse_integer
from spokeline.runtime import materialize, create_small_df, repartition_across_cores

DOCUMENT_INDEX = -1

# By default, Spark's JSON reader accepts syntax that is not valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_RESPONSE_FILE_PATTERN = r"/(-?[0-9]+)(?:_(-?[0-9]+))?\.json\z"


@dataclass(frozen=True)
class Feed:
    """A feed's record schema, output columns and reject conditions."""

    name: str
    record_schema: str
    columns: Callable[[], dict[str, Column]]
    faults: Callable[[], dict[str, Column]] = dict


def _rental_methods() -> Column:
    return F.coalesce(F.col("rental_methods"), F.array())


def _bike_count_by_type(bike_type: str) -> Column:
    """Extract one count from `[{"mechanical": 5}, {"ebike": 2}]`, whose element order varies."""
    return F.get(F.array_compact(F.col("num_bikes_available_types")[bike_type]), 0)


def _information_columns() -> dict[str, Column]:
    return {
        "station_code": F.col("stationCode"),
        **{name: F.col(name) for name in ("name", "capacity", "lon", "lat")},
        "rental_methods": _rental_methods(),
        "station_opening_hours": F.col("station_opening_hours"),
    }


def _status_columns() -> dict[str, Column]:
    return {
        "station_code": F.col("stationCode"),
        "num_bikes_available": F.col("num_bikes_available"),
        "numbikesavailable": F.col("numBikesAvailable"),
        "mechanical_available": _bike_count_by_type("mechanical"),
        "ebikes_available": _bike_count_by_type("ebike"),
        "num_docks_available": F.col("num_docks_available"),
        "numdocksavailable": F.col("numDocksAvailable"),
        **{
            name: F.col(name) for name in ("is_installed", "is_renting", "is_returning")
        },
        "rental_methods": _rental_methods(),
        "last_reported_at": from_epoch("last_reported"),
    }


def _status_reject_conditions() -> dict[str, Column]:
    is_type_missing = (
        _bike_count_by_type("mechanical").isNull()
        | _bike_count_by_type("ebike").isNull()
    )
    return {
        "missing_bike_type": is_type_missing,
        "missing_last_reported": F.isnull("last_reported"),
    }


# IDs are read as strings because the feeds send them both quoted and unquoted.
INFORMATION = Feed(
    "information",
    """station_id string, stationCode string, name string, lat double, lon double, capacity int,
    rental_methods array<string>, station_opening_hours string""",
    _information_columns,
)
STATUS = Feed(
    "status",
    """station_id string, stationCode string, num_bikes_available int, numBikesAvailable int,
    num_bikes_available_types array<struct<mechanical:int,ebike:int>>,
    num_docks_available int, numDocksAvailable int,
    is_installed int, is_renting int, is_returning int,
    last_reported long, rental_methods array<string>""",
    _status_columns,
    _status_reject_conditions,
)
FEEDS = (INFORMATION, STATUS)


def _extract_file_name_number(group: int) -> Column:
    return F.regexp_extract("file_path", _RESPONSE_FILE_PATTERN, group).try_cast("long")


def _doc_id() -> Column:
    file_name_error = F.raise_error(
        F.concat("file_path", F.lit(" is not named by its landing order"))
    )
    return F.coalesce(_extract_file_name_number(1), file_name_error).alias("doc_id")


def response_columns() -> list[Column]:
    """Derive the landed document columns from `file_path`, `file_modification_time` and `value`."""
    extracted_at = F.coalesce(
        F.timestamp_micros(_extract_file_name_number(2)),
        "file_modification_time",
        timestamp_literal(0),
    )
    payload = F.coalesce("value", F.lit(""))
    return [
        _doc_id(),
        extracted_at.alias("extracted_at"),
        payload.alias("payload"),
        F.col("file_path"),
    ]


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed documents, with their `file_path`, from a folder of one response body per file.

    Files are named `<doc_id>.json` or `<doc_id>_<poll>.json`, where `doc_id` is the landing
    sequence number and `poll` is the poll time in Unix microseconds. The poll time defaults to the
    file's modification time. Any other `.json` file name fails the job.
    """
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    doc_id = _doc_id()
    bodies_df = files_df.select(
        "_metadata.file_path", "_metadata.file_modification_time", "value"
    )
    # Spark lists empty files but returns no rows for them, and they must be reported as rejects.
    listing_df = create_small_df(
        spark, zip(files_df.inputFiles()), "file_path string"
    ).select(doc_id, "*")
    documents_df = listing_df.join(
        bodies_df.select(doc_id, *bodies_df.columns[1:]), "doc_id", "left"
    )
    return materialize(documents_df.select(*response_columns()))


def _deduplicate_documents(polls_df: DataFrame) -> DataFrame:
    """Deduplicate documents, count their `copies` and repartition them for parsing."""
    documents_df = polls_df.groupBy("doc_id", "extracted_at").agg(
        F.first("payload").alias("payload"), F.count("*").alias("copies")
    )
    return repartition_across_cores(documents_df, "doc_id")


def _with_records(documents_df: DataFrame, record_type: str) -> DataFrame:
    """Add `sent_at` and `records` to each document. `records` is null for invalid documents."""
    # Spark returns partial results for truncated JSON and ignores text after a complete value. The
    # `whole` sentinel detects truncation, as it is only parsed after a complete value. The array
    # check detects trailing text: anything that could follow the value inside the wrapper object
    # is invalid inside a single-element array.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1
    )
    wrapped_json = F.concat(F.lit('{"body":'), "payload", F.lit(',"whole":true}'))
    body_schema = (
        f"struct<lastUpdatedOther:long,data:struct<stations:array<{record_type}>>>"
    )
    parsed_df = documents_df.select(
        "*", _parse_once(wrapped_json, f"body {body_schema}, whole boolean")
    )
    is_valid = F.col("whole") & is_single_value & F.isnotnull("body.lastUpdatedOther")
    return parsed_df.select(
        *documents_df.columns,
        from_epoch("body.lastUpdatedOther").alias("sent_at"),
        F.when(is_valid, F.col("body.data.stations")).alias("records"),
    )


def _parse_once(json_col: Column, schema: str) -> Column:
    """Parse a JSON object into columns. The generator stops Spark from re-parsing it in filters."""
    return F.inline(F.array(F.from_json(json_col, schema, _STRICT_JSON_OPTIONS)))


def parse_entries(polls_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record, plus one with `record_index` -1 per document without records.

    Rejected rows have a non-null `reason` and their raw text in `content`. Records are parsed
    individually, so a malformed record does not affect the rest of its document.
    """
    raw_records_df = _with_records(_deduplicate_documents(polls_df), "string").select(
        "doc_id",
        "extracted_at",
        "copies",
        "sent_at",
        F.isnull("records").alias("is_bad"),
        F.when(F.isnull("records"), F.col("payload")).alias("bad_payload"),
        F.posexplode_outer("records").alias("position", "record"),
    )
    records_df = raw_records_df.select(
        "*", _parse_once(F.col("record"), feed.record_schema)
    )
    records_df = records_df.withColumn("station_id", parse_integer("station_id"))

    reason = F.when(F.col("is_bad"), "bad_document").when(F.isnull("position"), None)
    for name, condition in {
        "bad_station_id": F.isnull("station_id"),
        **feed.faults(),
    }.items():
        reason = reason.when(condition, name)
    return records_df.withColumn("reason", reason).select(
        "doc_id",
        F.coalesce("position", F.lit(DOCUMENT_INDEX)).alias("record_index"),
        "station_id",
        *[value.alias(name) for name, value in feed.columns().items()],
        F.col("sent_at").alias("last_updated_at"),
        "extracted_at",
        "copies",
        "reason",
        F.when(F.isnotnull("reason"), F.coalesce("record", "bad_payload")).alias(
            "content"
        ),
    )


def _is_valid() -> Column:
    return F.isnull("reason") & (F.col("record_index") != DOCUMENT_INDEX)


def valid_records(entries_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid records. With `strict`, rejects fail the job instead of being dropped."""
    if strict:
        error_message = F.format_string("%s in document %d", "reason", "doc_id")
        entries_df = entries_df.withColumn(
            "reason", F.when(F.isnotnull("reason"), F.raise_error(error_message))
        )
    return entries_df.filter(_is_valid()).drop("copies", "reason", "content")


def parse_records(polls_df: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Flatten landed documents to one typed row per valid record."""
    return valid_records(parse_entries(polls_df, feed), strict)


def extract_station_ids(polls_df: DataFrame) -> DataFrame:
    """Return the poll time and `station_id` of records with a valid ID, for any feed or stream."""
    ids_df = _with_records(polls_df, "struct<station_id:string>").select(
        "extracted_at", F.inline_outer("records")
    )
    return ids_df.withColumn("station_id", parse_integer("station_id")).dropna()


def get_rejected_entries(entries_df: DataFrame, feed: Feed) -> DataFrame:
    """Return rejected documents and records with their reject reason and raw text."""
    return entries_df.filter(F.isnotnull("reason")).select(
        F.lit(feed.name).alias("feed"),
        "doc_id",
        "record_index",
        "extracted_at",
        "station_id",
        "reason",
        "content",
    )


def build_document_audit(entries_df: DataFrame, feed: Feed) -> DataFrame:
    """Build one audit row per document. The `stations` array is bounded by the document's size."""
    is_rejected = F.isnotnull("reason")
    is_record = F.col("record_index") != DOCUMENT_INDEX
    return entries_df.groupBy(
        F.lit(feed.name).alias("feed"), "extracted_at", "doc_id", "copies"
    ).agg(
        F.bool_or(is_rejected & ~is_record).alias("is_bad"),
        F.count_if(_is_valid()).alias("valid_records"),
        F.count_if(is_rejected & is_record).alias("rejected_records"),
        F.collect_set(F.when(_is_valid(), F.col("station_id"))).alias("stations"),
    )


def build_poll_audit(document_audit_df: DataFrame) -> DataFrame:
    """Aggregate document audits into per-poll duplicate, reject, record and station counts."""

    def sum_once_per_document(value: Column) -> Column:
        return F.sum(F.when(F.coalesce("position", F.lit(0)) == 0, value))

    exploded_df = document_audit_df.select(
        "*", F.posexplode_outer("stations").alias("position", "station_id")
    )
    return exploded_df.groupBy("feed", "extracted_at").agg(
        sum_once_per_document(F.lit(1)).alias("documents"),
        sum_once_per_document(F.col("copies") - 1).alias("repeated_documents"),
        sum_once_per_document(F.col("is_bad").cast("int")).alias("bad_documents"),
        sum_once_per_document(F.col("valid_records")).alias("valid_records"),
        sum_once_per_document(F.col("rejected_records")).alias("rejected_records"),
        F.count_distinct("station_id").alias("stations"),
    )


def _infer_json_type(column: str) -> Column:
    first_char = F.substring(F.coalesce(F.to_json(column), F.lit("null")), 1, 1)
    return (
        F.when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == '"', "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )


def profile_fields(polls_df: DataFrame, feed: Feed) -> DataFrame:
    """Profile the JSON type, frequency and first and last appearance of every observed field.

    Fields outside the feed's schema are included. Records are grouped by inferred schema first, so
    only one record per schema is exploded.
    """
    records_df = _with_records(_deduplicate_documents(polls_df), "variant").select(
        "extracted_at", F.explode("records").alias("record")
    )
    schemas_df = materialize(
        records_df.groupBy(F.schema_of_variant("record")).agg(
            F.first("record").cast("map<string,variant>").alias("fields"),
            F.count("*").alias("records"),
            F.min("extracted_at").alias("first_seen_at"),
            F.max("extracted_at").alias("last_seen_at"),
        )
    )
    total_records = schemas_df.agg(F.sum("records")).first()[0]
    fields_df = schemas_df.select("*", F.explode("fields").alias("field_name", "value"))
    group_keys = (
        F.lit(feed.name).alias("feed"),
        "field_name",
        _infer_json_type("value").alias("json_type"),
    )
    return fields_df.groupBy(*group_keys).agg(
        F.sum("records").alias("records"),
        (F.sum("records") / F.lit(total_records)).alias("record_share"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
