"""Assemble WARC records into one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    regexp_extract,
    struct,
    try_to_timestamp,
    when,
)

from searoom.llm.warc_files import BROADCAST_ORIGINALS
from searoom.operators.joins import broadcast_if_small, prepare_skew_join
from searoom.sources.scratch import scratch_scope, materialize

RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")
PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` of each record linked to a response through ``concurrent_to``.

    Links are treated as undirected because crawlers differ in which record references which. Two
    hops cover a transaction, e.g. metadata -> request -> response. Direct links take precedence.
    """
    references = records.select("record_id", explode("concurrent_to").alias("other"))
    links = references.union(references.select("other", "record_id"))
    responses = records.filter(col("record_type").isin(*RESPONSE_RECORD_TYPES))
    direct_links = (
        links.join(
            responses.select(col("record_id").alias("other")), "other", "left_semi"
        )
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    direct_links = materialize(direct_links, "direct-links")
    unresolved_links = links.join(direct_links, "record_id", "left_anti").join(
        responses, "record_id", "left_anti"
    )
    indirect_links = (
        unresolved_links.join(
            direct_links.withColumnRenamed("record_id", "other"), "other"
        )
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    return direct_links.union(indirect_links)


def _get_auxiliary_records(records: DataFrame) -> DataFrame:
    def get_first_record(record_type: str, content_col: str) -> Column:
        matching_id = when(col("record_type") == record_type, col("record_id"))
        return min_by(struct("record_id", content_col), matching_id).alias(record_type)

    return (
        records.filter(col("record_type").isin(*AUXILIARY_RECORD_TYPES))
        .select("record_id", "record_type", "http_head", "fields")
        .dropDuplicates(["record_id"])
        .join(_resolve_capture_ids(records), "record_id")
        .groupBy("capture_id")
        .agg(
            get_first_record("request", "http_head"),
            get_first_record("metadata", "fields"),
            count("*").alias("n_companions"),
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource from ``read_records``, across all files.

    ``request``, ``response`` and ``metadata`` are structs. For a revisit, ``response`` holds the
    payload of the referenced record and ``original`` describes that record. Missing parts are
    null. If there are several request or metadata records, the one with the lowest id is used, and
    ``n_companions`` counts them all. A duplicated record yields two rows but no join fan-out.

    ``records`` is scanned several times, so it should be materialized. Payloads are shuffled only
    to their output row, plus once more if there are too many revisited ids to broadcast.
    """
    is_revisit = col("record_type") == "revisit"
    revisited_ids = (
        records.filter(is_revisit)
        .select(col("refers_to").alias("capture_id"))
        .distinct()
    )
    with scratch_scope() as persist:
        auxiliary_records = persist(_get_auxiliary_records(records), "companions")
        revisited_ids = broadcast_if_small(
            persist(revisited_ids, "revisited"), BROADCAST_ORIGINALS
        )
    responses = (
        records.filter(col("record_type").isin(*RESPONSE_RECORD_TYPES))
        .select(
            "record_id",
            "record_type",
            "refers_to",
            "url",
            "date",
            "http_head",
            *PAYLOAD_COLUMNS
        )
        .withColumnRenamed("record_id", "capture_id")
        .join(auxiliary_records, "capture_id", "left")
    )
    full_responses = responses.filter(~is_revisit)
    revisits = responses.filter(is_revisit)
    originals = (
        full_responses.join(revisited_ids, "capture_id", "left_semi")
        .select(
            "capture_id",
            struct("capture_id", "url", "metadata").alias("original"),
            *PAYLOAD_COLUMNS
        )
        .dropDuplicates(["capture_id"])
        .withColumnRenamed("capture_id", "refers_to")
    )
    resolved_revisits = revisits.drop(*PAYLOAD_COLUMNS).join(
        prepare_skew_join(originals, "refers_to"), "refers_to", "left"
    )
    status = regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    return full_responses.unionByName(
        resolved_revisits, allowMissingColumns=True
    ).select(
        "capture_id",
        "url",
        try_to_timestamp("date").alias("captured_at"),
        "request",
        struct(
            "record_type", status.alias("status"), "http_head", *PAYLOAD_COLUMNS
        ).alias("response"),
        "metadata",
        "original",
        coalesce("n_companions", lit(0)).alias("n_companions"),
    )
