"""Read and write web pages as WARC archives, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.warc_source import read_warc, write_warc
from spokeline.operators.joins import lookup_join
from spokeline.runtime import materialize

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DIGEST_PREFIX = "sha1:"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per row from `page_id`, `url` and `html`, ignoring other columns.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id` is
    written as a response record and the rest as revisit records. If several rows share that id,
    each is written as a response. A null id sorts lowest. Null html is written as an empty payload,
    and a null URL is omitted from the record.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    by_digest = payloads.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        payloads, materialize(originals.filter("copies > 1")), ["digest"]
    )

    refers_to = F.nullif(F.col("original"), F.col("page_id"))
    is_revisit = refers_to.isNotNull()
    headers = {
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": refers_to,
        "Payload-Length": F.when(is_revisit, F.col("size")),
    }
    date = (fetched_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = joined.select(
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _record_id(F.col("page_id")).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit(_DIGEST_PREFIX), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id(refers_to)).alias("refers_to"),
        F.lit(200).alias("http_status"),
        F.lit("text/html; charset=utf-8").alias("http_content_type"),
        F.map_from_arrays(
            F.lit(list(headers)),
            F.array(*[value.cast("string") for value in headers.values()]),
        ).alias("headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the id, URL, record type, payload size and payload SHA-1 of each archived page.

    Response records include `html`, and their size and digest are recomputed from the payload.
    Revisit records have null `html`, and `refers_to` holds the `page_id` of the original response.
    """
    records = read_warc(spark, path, F.col("record_type").isin(RESPONSE, REVISIT))
    stored_payload = F.when(F.col("record_type") == RESPONSE, F.col("payload"))
    declared_digest = F.substr(F.col("payload_digest"), F.lit(len(_DIGEST_PREFIX) + 1))

    def header_as_long(header: str) -> Column:
        return F.col("headers")[header].cast("long")

    return records.select(
        header_as_long("page-id").alias("page_id"),
        F.coalesce(F.length(stored_payload), header_as_long("payload-length")).alias(
            "payload_bytes"
        ),
        F.coalesce(F.sha1(stored_payload), declared_digest).alias("payload_digest"),
        "record_type",
        header_as_long("refers-to-page-id").alias("refers_to"),
        F.col("target_uri").alias("url"),
        stored_payload.cast("string").alias("html"),
    )


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page id and payload digest, so revisits can reference the response."""
    md5_hex = F.md5(F.concat_ws(" ", page_id, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
