"""Write and index WARC archives of web pages, deduplicating identical payloads."""

import datetime as dt
import string
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)

from tillsight.llm.batches import Columns, map_partitions
from tillsight.llm.frames import stored, text_or_empty
from tillsight.llm.tables import read_table
from tillsight.llm.warc_reader import resolve_uri, read_archives
from tillsight.llm.warc_records import WarcRecord
from tillsight.sources.files import Folder
from tillsight.sources.scratch import create_scratch_path

MIN_REVISIT_BYTES = 100

# The standard WARC profile for a revisit record whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new folder and return the files written.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: one row with the smallest ID (nulls last) becomes the response, and the rest become revisits of
    it. A null URL is written as ``about:blank``, and a null ID is omitted. ``captured_at`` defaults to the current
    time. Set ``gzip_level`` to None to disable compression. Duplicate rows each get a record, extra columns are
    ignored, and empty input leaves the folder empty.

    Each task writes to a hidden temporary file and renames it on completion, so retries don't leave duplicate files.
    """
    output_folder = Folder(pages.sparkSession, folder)
    output_folder.create()
    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_file, folder=output_folder.uri(), date=date, gzip_level=gzip_level
    )
    return stored(
        map_partitions(
            _plan_records(pages, min_revisit_bytes),
            write_fn,
            "file string, records long",
        )
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index the response and revisit records from ``read_archives``, including each record's file and offset.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload actually read. For a revisit, they come from
    the referenced response, whose page ID is ``refers_to``. All three are null if that response is not in ``records``.
    """
    fields = col("fields")
    captures = records.filter(fields["warc-type"].isin("response", "revisit")).select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("target"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "file",
        "offset",
    )
    captures = stored(captures)
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = captures.filter(col("record_type") == "response")
    targets = responses.select(
        col("record_id").alias("target"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = (
        captures.filter(col("record_type") == "revisit")
        .drop(*payload_cols)
        .join(targets, "target", "left")
    )
    indexed = responses.unionByName(revisits, allowMissingColumns=True)
    return indexed.select(
        "page_id", *payload_cols, "record_type", "refers_to", "file", "offset"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per output record. Revisits have a null ``payload``; ``shared`` flags them and their responses."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    page_key = struct(
        col("page_id").isNull().alias("unnamed"),
        "page_id",
        "url",
        monotonically_increasing_id(),
    )
    eligible = stored(
        pages.filter(col("size") >= min_revisit_bytes).select(
            "digest", "size", page_key.alias("page")
        )
    )
    dup_groups = eligible.groupBy("digest").agg(
        F.min("page").alias("first"), count("*").alias("pages")
    )
    dup_groups = stored(dup_groups.filter(col("pages") > 1).select("digest", "first"))

    unshared = pages.join(dup_groups, "digest", "anti").withColumn("shared", lit(False))
    originals = dup_groups.join(
        pages.join(dup_groups, "digest", "semi").dropDuplicates(["digest"]), "digest"
    )
    originals = originals.select(
        "digest", "first.page_id", "first.url", "size", "payload"
    )
    revisits = eligible.join(dup_groups, "digest").filter(col("page") != col("first"))
    shared = originals.unionByName(
        revisits.select("digest", "page.page_id", "page.url", "size"), True
    )
    return unshared.unionByName(shared.withColumn("shared", lit(True)))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, gzip_level: int | None
) -> Iterator[Columns]:
    pages = (page for batch in batches for page in batch.to_pylist())
    first_page = next(pages, None)
    if first_page is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    file_system, path = resolve_uri(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for record_number, page in enumerate(chain([first_page], pages), start=1):
            stream.write(
                _record(page, folder, f"{file_name}#{record_number}", date).to_bytes(
                    gzip_level
                )
            )
    file_system.move(temp_path, f"{path}/{file_name}")
    yield {"file": [f"{folder}/{file_name}"], "records": [record_number]}


def _record(page: dict, folder: str, position: str, date: str) -> WarcRecord:
    """Build the response or revisit record for a page.

    A shared response's record ID is derived from its payload digest, so revisits can reference it without a lookup.
    """
    is_revisit = page["payload"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            folder, page["digest"] if page["shared"] and not is_revisit else position
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["WARC-Page-ID"] = quote(str(page["page_id"]))
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(folder, page["digest"]),
        }
    return WarcRecord(
        fields, _HTTP_HEADER.format(page["size"]).encode() + (page["payload"] or b"")
    )


def _record_id(folder: str, name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}/{name}').urn}>"


def query_archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    folder = create_scratch_path(spark, "archives")
    write_pages(read_table(spark, data_dir, "pages"), folder)
    return index_captures(read_archives(spark, folder)).drop("file", "offset")
