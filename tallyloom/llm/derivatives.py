"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    decode,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    struct,
    substr,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.llm.warc import (
    digest,
    header,
    build_record_head,
    record_id,
    write_archives,
)
from tallyloom.llm.web_pages import PAGE_SCHEMA, parse_http_response

# Maps each derived record type to its file suffix and content type.
_FORMATS = {
    "metadata": ("warc.wat", "application/json"),
    "conversion": ("warc.wet", "text/plain; charset=utf-8"),
}
# Maps each derived record header to the response header it is copied from.
_INHERITED_HEADERS = {
    "WARC-Date": "WARC-Date",
    "WARC-Target-URI": "WARC-Target-URI",
    "WARC-Refers-To": "WARC-Record-ID",
}
_ERROR_HEADER = "WARC-Derivation-Error"
# Captures a header's name and value, including indented continuation lines.
_HEADER_LINE = r"\n([^:\r\n]++):[ \t]*+([^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)"
_HTTP_HEAD = r"(?s)\AHTTP/[\d.]+ +\d{3}(?!\w).*?(?:\n\r?\n|\z)"
_BATCH_CHARACTERS = 1 << 20


def derive_records(records: DataFrame) -> DataFrame:
    """Return the ``series``, ``head`` and ``block`` of the records derived from each response.

    Every response produces a *metadata* record: JSON with all its WARC and HTTP headers, its digests
    and their verification result, and the page title and links. A response with readable HTML or
    plain text also produces a *conversion* record with the full text, even if it is empty. Both
    reference the response in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``, and carry
    the response's URI, date and payload digest. Text over one megabyte is split into *continuation*
    records, each with a metadata record for its links, so there is no limit on decoded page size.

    Data loss is always reported. If a payload cannot be fully decoded, its records contain the
    partial content and the error. A ``read_archives`` row with an ``error`` produces a metadata
    record with the error and the file name. Other record types, and other rows with a null head,
    are skipped.

    A null block is treated as empty, and headers missing from the response are omitted. Record IDs
    are derived from the response's head, so duplicate rows produce duplicate records. Other columns
    are not read, empty input gives empty output, and no shuffle is required.
    """
    responses = (
        _parse_pages(_select_responses_and_errors(records))
        .withColumn("error", coalesce("error", "page.error"))
        .withColumn("metadata", _metadata())
        .withColumns(
            {
                f"{record_type}_id": _id(record_type, col("page.segment"))
                for record_type in _FORMATS
            }
        )
        .withColumns({name: header(name) for name in _INHERITED_HEADERS.values()})
    )
    has_text = isnotnull("page.text")
    is_continuation = col("page.segment") > 1
    metadata = _build_derived_record(
        "metadata",
        col("metadata"),
        {"WARC-Concurrent-To": when(has_text, col("conversion_id"))},
    )
    conversion = _build_derived_record(
        "conversion",
        col("page.text"),
        {
            "WARC-Type": when(is_continuation, "continuation").otherwise("conversion"),
            "WARC-Concurrent-To": col("metadata_id"),
            "WARC-Segment-Number": col("page.segment").cast("string"),
            "WARC-Segment-Origin-ID": when(is_continuation, _id("conversion", lit(1))),
            "WARC-Segment-Total-Length": col("page.total_bytes").cast("string"),
        },
    )
    derived = when(has_text, array(metadata, conversion)).otherwise(array(metadata))
    return responses.select(inline_outer(derived))


def build_derivatives(records: DataFrame, output_dir: str) -> DataFrame:
    """Write derived records to ``.warc.wat.gz`` and ``.warc.wet.gz`` files and return the listing.

    Rows are handled as in ``derive_records``. No files are written if no records are derived.
    """
    return write_archives(derive_records(records), output_dir)


def describe_derivatives(records: DataFrame) -> DataFrame:
    """Parse derived records into columns for their references, block integrity and content.

    Returns one row per input row, with nulls for missing headers or a missing block. ``error`` is
    the derivation error stored in the record, falling back to the error from reading its archive.
    """
    exact_header = partial(header, any_case=False)
    return records.select(
        exact_header("WARC-Type").alias("record_type"),
        exact_header("WARC-Record-ID").alias("record_id"),
        exact_header("WARC-Refers-To").alias("refers_to"),
        exact_header("WARC-Concurrent-To").alias("concurrent_to"),
        exact_header("WARC-Target-URI").alias("target_uri"),
        exact_header("WARC-Refers-To-Payload-Digest").alias("source_digest"),
        (exact_header("WARC-Block-Digest") == digest(col("block"))).alias("intact"),
        col("block").cast("string").alias("content"),
        exact_header("WARC-Segment-Number").try_cast("int").alias("segment"),
        coalesce(
            exact_header(_ERROR_HEADER), _optional_string_column(records, "error")
        ).alias("error"),
    )


def _optional_string_column(records: DataFrame, name: str) -> Column:
    return col(name) if (name, "string") in records.dtypes else lit(None).cast("string")


def _select_responses_and_errors(records: DataFrame) -> DataFrame:
    """Select responses and read errors, giving errors a synthetic head naming the corrupt file."""
    error = when(isnull("head"), _optional_string_column(records, "error"))
    block = col("block")
    error_head = concat_ws(
        "\nWARC-Target-URI: ", error, _optional_string_column(records, "uri")
    )
    http_head = regexp_extract(decode(block, "ISO-8859-1"), _HTTP_HEAD, 0)
    payload = substr(block, length(http_head) + 1)
    digests = {
        "block_digest": digest(block),
        "payload_digest": coalesce(header("WARC-Payload-Digest"), digest(payload)),
    }
    return (
        records.where(
            (lower(rtrim(header("WARC-Type"))) == "response") | error.isNotNull()
        )
        .select(coalesce("head", error_head), coalesce(block, lit(b"")), error)
        .toDF("head", "block", "error")
        .withColumns(
            {name: when(isnull("error"), value) for name, value in digests.items()}
        )
    )


def _parse_pages(responses: DataFrame) -> DataFrame:
    """Replace each ``block`` with a parsed ``page`` struct, emitting one row per segment."""
    page_type = StructType.fromDDL(PAGE_SCHEMA)
    arrow_type = to_arrow_type(page_type)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, pages in _iter_page_batches(batch["block"]):
                passthrough = batch.drop_columns("block").take(row_indices)
                yield passthrough.append_column("page", pa.array(pages, arrow_type))

    fields = [*responses.drop("block").schema]
    return responses.mapInArrow(
        parse_batches, StructType(fields).add("page", page_type)
    )


def _iter_page_batches(blocks: pa.Array) -> Iterator[tuple[list[int], list[dict]]]:
    row_indices, pages, size = [], [], 0
    for row_index, block in enumerate(blocks):
        for page in parse_http_response(block.as_py()):
            row_indices.append(row_index)
            pages.append(page)
            size += len(page.get("text", "")) + len(" ".join(page.get("links", ())))
            if size >= _BATCH_CHARACTERS:
                yield row_indices, pages
                row_indices, pages, size = [], [], 0
    if row_indices:
        yield row_indices, pages


def _id(record_type: str, segment: Column) -> Column:
    return record_id(lit(record_type), col("head"), segment.cast("string"))


def _build_derived_record(
    record_type: str, content: Column, extra_headers: dict[str, Column]
) -> Column:
    series, content_type = _FORMATS[record_type]
    headers = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": col(f"{record_type}_id"),
        **{name: col(source) for name, source in _INHERITED_HEADERS.items()},
        "WARC-Refers-To-Payload-Digest": col("payload_digest"),
        **extra_headers,
        _ERROR_HEADER: col("error"),
        "Content-Type": lit(content_type),
    }
    block = content.cast("binary")
    head = build_record_head(headers, block)
    return struct(lit(series).alias("series"), head.alias("head"), block.alias("block"))


def _metadata() -> Column:
    """Build the metadata JSON, keeping WARC headers as pairs to preserve order and duplicates."""
    names, values = (
        regexp_extract_all("head", lit(_HEADER_LINE), group) for group in (1, 2)
    )
    pairs = zip_with(names, values, lambda name, value: array(name, value))
    declared_digest = header("WARC-Block-Digest")
    is_base32_sha1 = declared_digest.rlike("^sha1:[A-Z2-7]{32}$")
    return to_json(
        struct(
            pairs.alias("warc_headers"),
            col("block_digest"),
            when(is_base32_sha1, declared_digest == col("block_digest")).alias(
                "block_intact"
            ),
            col("payload_digest"),
            col("page.status").alias("http_status"),
            col("page.headers").alias("http_headers"),
            col("page.title"),
            col("page.links"),
            col("page.segment"),
            col("error"),
        )
    )
