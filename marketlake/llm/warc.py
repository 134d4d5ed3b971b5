"""Read and write WARC 1.1 archives, storing duplicate payloads as revisit records.

Only headers are shuffled by payload digest, so even a payload that makes up a third of a crawl does
not skew the shuffle of the bodies. All I/O goes through Spark, on any file system that it supports.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.batches import (
    SHUFFLE_CLEANUP_CONF,
    BATCH_BYTES,
    quoted_column,
    make_kernel_udf,
    columns_except,
    checkpoint_and_release_shuffles,
)
from marketlake.session import sql_settings
from marketlake.sources.files import change_suffix
from marketlake.sources.shipping import ship_library

RESPONSE, REVISIT = "response", "revisit"
# Maps each string column of a record to its WARC header field. The last is an extension field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "WARC-Page-ID",
}
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in FIELDS),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def page_records(
    pages: DataFrame,
    date: str = "1970-01-01T00:00:00Z",
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build a response record for each page, captured at `date`, with its UTF-8 HTML as payload.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and a null id is omitted
    from the header. The record id is a hash of the other fields, so duplicate rows produce
    identical records. Pages are never truncated. Other columns are ignored.
    """
    captures = pages.select(
        quoted_column(pages, page_id_col).cast("string").alias("page_id"),
        F.coalesce(quoted_column(pages, url_col), F.lit("about:blank")).alias(
            "target_uri"
        ),
        F.coalesce(quoted_column(pages, html_col), F.lit(""))
        .cast("binary")
        .alias("payload"),
        F.lit(date).alias("date"),
    ).withColumn("payload_digest", _digest(F.col("payload")))
    return captures.withColumns(
        {
            "record_type": F.lit(RESPONSE),
            "record_id": _record_id("page_id", "target_uri", "date", "payload_digest"),
            "http_head": F.format_string(
                _HTTP_HEADER_TEMPLATE, F.octet_length("payload")
            ).cast("binary"),
            **{
                name: F.lit(None).cast("string")
                for name in FIELDS
                if name.startswith("refers")
            },
        }
    ).select(*_RECORD_SCHEMA.names)


def deduplicate(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Convert responses with a duplicate payload of at least `min_bytes` into revisit records.

    One response per payload is kept as the original, chosen by lowest page id (nulls last), then
    earliest date, then lowest record id. Each new revisit gets a new record id, a reference to the
    original and an empty payload. Existing revisits are updated to reference the original with the
    same digest, if any. Records with the same id and digest are deduplicated, and missing digests
    are computed. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    is_response = F.col("record_type") == RESPONSE
    digest = F.coalesce(
        "payload_digest", F.when(is_response, _digest(F.col("payload")))
    )
    records = (
        records.select(*_RECORD_SCHEMA.names)
        .withColumn("payload_digest", digest)
        .withColumn("identity", F.concat_ws(" ", "record_id", "payload_digest"))
    )
    page_id = F.col("page_id").try_cast("long")
    sort_key = F.struct(
        page_id.isNull(), page_id, "date", "identity", "record_id", "target_uri"
    )
    headers = checkpoint_and_release_shuffles(
        records.where(~is_response | (F.octet_length("payload") >= min_bytes)).select(
            "identity",
            "payload_digest",
            F.when(is_response, sort_key).alias("response"),
        )
    )
    originals = checkpoint_and_release_shuffles(
        headers.groupBy("payload_digest")
        .agg(F.min("response").alias("original"), F.count("*").alias("records"))
        .where((F.col("records") > 1) & F.col("original").isNotNull())
    )
    revisits = (
        headers.join(originals, "payload_digest")
        .where(F.col("identity") != F.col("original.identity"))
        .select("identity", "original")
        .dropDuplicates(["identity"])
    )
    updates = {
        "record_type": F.lit(REVISIT),
        "record_id": F.when(is_response, _record_id("identity")).otherwise(
            F.col("record_id")
        ),
        "refers_to": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(b""),
    }
    unchanged = F.col("original").isNull()
    return (
        records.dropDuplicates(["identity"])
        .join(revisits, "identity", "left")
        .withColumns(
            {
                name: F.when(unchanged, F.col(name)).otherwise(expr)
                for name, expr in updates.items()
            }
        )
        .select(*_RECORD_SCHEMA.names)
    )


def resolve_revisits(
    records: DataFrame, restore_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `restore_cols` from the response that it references.

    Adds `original_page_id`, which is null for responses. A revisit whose original is missing gets
    nulls. `records` is scanned three times, so persist it first if it is expensive to compute.
    Empty input returns an empty DataFrame. Other columns pass through, unless an output column has
    the same name.
    """
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = records.where(is_revisit)
    others = records.where(~is_revisit)
    content = F.struct(F.col("page_id").alias("original_page_id"), *restore_cols)
    originals = checkpoint_and_release_shuffles(
        others.select("record_id", content.alias("content")).dropDuplicates(
            ["record_id"]
        )
    )
    passthrough = F.struct(
        *columns_except(revisits, ["original_page_id", *restore_cols])
    )
    resolved = (
        revisits.select(F.col("refers_to").alias("record_id"), passthrough.alias("row"))
        .join(originals, "record_id", "left")
        .select("row.*", "content.*")
    )
    return others.withColumn(
        "original_page_id", F.lit(None).cast("string")
    ).unionByName(resolved)


def write_archives(records: DataFrame, path: str) -> None:
    """Write records to `.warc.gz` files in a new directory, one gzip member per record.

    Content lengths and block digests are recomputed. Line breaks in header values are
    percent-encoded. Empty input produces an empty archive.
    """
    block = F.concat(
        *(F.coalesce(name, F.lit(b"")) for name in ("http_head", "payload"))
    )
    header_fields = {
        **{field: _escape_line_breaks(F.col(name)) for name, field in FIELDS.items()},
        "WARC-Profile": F.when(F.col("record_type") == REVISIT, _REVISIT_PROFILE),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = (
        F.concat(F.lit(f"{field}: "), value) for field, value in header_fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n")).cast(
        "binary"
    )
    record = F.concat(header, block, F.lit(b"\r\n\r\n"))
    member = make_kernel_udf(records, _compress, "member binary")(record)["member"]
    # The text writer copies bytes unchanged and only commits output from successful tasks.
    with sql_settings(records.sparkSession, SHUFFLE_CLEANUP_CONF):
        records.select(member.cast("string")).write.text(
            path, compression="none", lineSep="\0"
        )
    change_suffix(records.sparkSession, path, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from the `.warc` and `.warc.gz` files in a directory.

    Each task loads one whole compressed file at a time, so files are subject to Spark's 2 GB limit
    per value. A corrupt file raises an error that includes its path.
    """

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for row in _parse_records(file_path.as_py(), content.as_buffer()):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + len(row["http_head"]) + 512
                if buffered_bytes > 8 * BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    ship_library(spark)
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path", "content").mapInArrow(
        parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _record_id(*columns: str) -> Column:
    """Derive a version 8 UUID from a hash of `columns`, so ids are stable across task retries."""
    hex_digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).+", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _escape_line_breaks(value: Column) -> Column:
    return F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _compress(records: pa.Array) -> dict[str, object]:
    """Gzip each record and strip the final zero byte, which the writer's line separator restores.

    That byte is the most significant byte of the record's size. If it is nonzero, an empty gzip
    member is appended first.
    """
    members = (
        zlib.compress(record, level=1, wbits=31) for record in records.to_pylist()
    )
    empty = zlib.compress(b"", wbits=31)
    return {
        "member": [
            (member + empty if member[-1] else member)[:-1] for member in members
        ]
    }


def _parse_records(path: str, content: pa.Buffer) -> Iterator[dict]:
    raw = pa.BufferReader(content)
    stream = gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
    try:
        while version := stream.readline():
            if version.isspace():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError("no record starts here")
            lines = []
            while (line := stream.readline()).strip(b"\r\n"):
                lines.append(line.decode(errors="replace").partition(":"))
            header = {field.lower(): value.strip() for field, _, value in lines}
            block = stream.read(length := int(header["content-length"]))
            if len(block) != length:
                raise ValueError("a record is cut off")
            if header["warc-type"] in (RESPONSE, REVISIT):
                payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end()
                row = {key: header.get(field.lower()) for key, field in FIELDS.items()}
                yield row | {
                    "http_head": block[:payload_start],
                    "payload": block[payload_start:],
                }
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"{path} is no valid archive: {error!r}") from error
