"""Write pages to ZIP-packaged web archives (WACZ layout), deduplicating payloads."""

import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from uuid import uuid4
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotgrid.llm.salting import join_group_aggregates
from slotgrid.llm.warc_reader import Packages, resolve_file_system
from slotgrid.llm.warc_records import (
    RESPONSE,
    REVISIT,
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    build_http_head,
    format_cdxj_line,
    escape_target_uri,
)
from slotgrid.llm.words import content_digest, split_batches, text_or_empty
from slotgrid.storage.files import Folder
from slotgrid.storage.scratch import materialize

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

# Tasks roll over to a new ZIP member at this size, which bounds the in-memory index.
MEMBER_BYTES = 256 * 1024 * 1024

_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 1


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    member_bytes: int = MEMBER_BYTES,
) -> Packages:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new shared folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the rest get revisit records. Each task writes one package to a hidden
    temporary file and then renames it, so retries overwrite their own output and readers never see
    a partial package.

    Null html is written as an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``. Null ids sort last, and rows that tie for the smallest id all get response
    records. Other columns are ignored, and empty input produces no packages.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    target.create()
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
        content_digest("html").alias("digest"),
    )
    with_originals = join_group_aggregates(
        hashed_pages,
        "digest",
        F.count("*").alias("copies"),
        F.min("page_id").alias("first_id"),
        F.min_by("url", "page_id").alias("first_url"),
        spread_by=F.struct("page_id", "url"),
        refine=lambda payloads: payloads.where("copies > 1"),
        how="left",
    )
    is_not_first = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    refers_to = F.when(
        is_not_first & (F.length("payload") >= min_revisit_bytes), F.col("first_id")
    )
    records = with_originals.select(
        *hashed_pages.columns, refers_to.alias("refers_to"), "first_url"
    )
    moment = (captured_at or datetime.now(UTC)).astimezone(UTC)
    writer = partial(
        _write_partition, folder=target.path, moment=moment, member_bytes=member_bytes
    )
    return Packages(materialize(records.mapInArrow(writer, "package string")))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, moment: datetime, member_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, path = resolve_file_system(folder)
    name = f"part-{TaskContext.get().partitionId():06d}.wacz"
    temp_name = f".draft-{uuid4().hex}"
    with file_system.open_output_stream(f"{path}/{temp_name}", None, 1 << 20) as file:
        _write_package(file, chain([first_page], pages), moment, member_bytes)
    file_system.move(f"{path}/{temp_name}", f"{path}/{name}")
    yield pa.record_batch({"package": [f"{folder}/{name}"]})


def _write_package(
    file: BinaryIO, pages: Iterator[dict], moment: datetime, member_bytes: int
) -> None:
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    with ZipFile(file, "w") as package:
        # Both loops consume the same iterator, so each outer iteration starts a new ZIP member.
        for part, first_page in enumerate(pages):
            name, offset, index = f"data-{part}.warc.gz", 0, []
            with package.open(
                ZipInfo(f"archive/{name}"), "w", force_zip64=True
            ) as member:
                for page in chain([first_page], pages):
                    record = _build_record(page, date)
                    length = member.write(
                        zlib.compress(
                            record.to_bytes(), _COMPRESSION_LEVEL, _GZIP_WBITS
                        )
                    )
                    url, digest = map(
                        record.fields.get, ["WARC-Target-URI", "WARC-Payload-Digest"]
                    )
                    location = {"filename": name, "offset": offset, "length": length}
                    index.append(
                        format_cdxj_line(url, timestamp, digest=digest, **location)
                    )
                    if (offset := offset + length) >= member_bytes:
                        break
            lines = "".join(sorted(index))
            package.writestr(
                f"indexes/data-{part}.cdxj", lines, ZIP_DEFLATED, _COMPRESSION_LEVEL
            )
        resources = [
            {"path": info.filename, "bytes": info.file_size}
            for info in package.filelist
        ]
        manifest = {"profile": "data-package", "created": date, "resources": resources}
        package.writestr("datapackage.json", json.dumps(manifest))


def _build_record(page: dict, date: str) -> Record:
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = build_http_head(len(page["payload"]))
    if page["refers_to"] is None:
        return Record(fields, http_head + page["payload"])
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To-Target-URI": escape_target_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["refers_to"],
    }
    return Record(fields | revisit_fields, http_head)
