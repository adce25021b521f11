"""Web archives in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding whole WARC
records, followed by a seek table in a skippable frame.  An index maps every
record to its frame and to its place inside the frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from gridpulse.llm.frames import quoted

#: Magic numbers of the seekable format: the skippable frame and the table's footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = ("page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``: local paths, file:, hdfs:, s3: and whatever else Arrow knows."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record: the HTTP response, or its header alone for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    whole = fields["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole
            else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "html": payload.decode() if whole else None}


def _writer(folder: str, frame_bytes: int, level: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _open(folder)
        name, out, table, position = f"{uuid.uuid4().hex}.warc.zst", None, [], 0
        compressor = zstandard.ZstdCompressor(level=level)
        records, index, held = [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal position, records, index, held
            frame = compressor.compress(b"".join(records))
            out.write(frame)
            rows = pd.DataFrame(index, columns=["page_id", "record_start", "record_bytes"]).astype({"page_id": "Int64"})
            rows = rows.assign(bundle=f"{folder}/{name}", frame_start=position, frame_bytes=len(frame))
            table.append((len(frame), held))
            position, records, index, held = position + len(frame), [], [], 0
            return rows[["page_id", "bundle", "frame_start", "frame_bytes", "record_start", "record_bytes"]]

        for batch in batches:
            for page_id, url, html, digest, first in batch.itertuples(index=False, name=None):
                page_id, first = (None if pd.isna(x) else int(x) for x in (page_id, first))
                record = _record(page_id, url, (html or "").encode(), digest, first)
                if out is None:
                    system.create_dir(root)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                if held and held + len(record) > frame_bytes:
                    yield flush()
                index.append((page_id, held, len(record)))
                records.append(record)
                held += len(record)
        if out is not None:
            yield flush()
            body = b"".join(struct.pack("<II", *entry) for entry in table) + struct.pack("<IBI", len(table), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
            out.close()
    return write


def write_bundles(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 100, frame_bytes: int = 1 << 20,
                  level: int = 3) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html) and return the index.

    Of the pages with equal content of at least ``min_revisit_bytes``, the one
    with the smallest id is stored whole; the others become revisit records that
    point to it.  Each task writes its own bundle into ``folder``.  The index is
    written to ``folder/index``; bundles that a lost or repeated task left are
    not in it.  A null html is an empty page, and a null page_id or url is left out
    of its record.  Rows that repeat the smallest id are all stored whole.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    firsts = known.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = known.join(firsts, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("first"))
    rows.mapInPandas(_writer(folder, frame_bytes, level), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The archived records that ``index`` lists, each frame being fetched and unpacked once."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for bundle, start, size, places in batch.itertuples(index=False, name=None):
                system, path = _open(bundle)
                with system.open_input_file(path) as source:
                    frame = zstandard.ZstdDecompressor().decompress(source.read_at(size, start))
                found = pd.DataFrame([_parse(frame[p["record_start"]:p["record_start"] + p["record_bytes"]])
                                      for p in places], columns=names)
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    frames = index.groupBy("bundle", "frame_start", "frame_bytes") \
        .agg(F.collect_list(F.struct("record_start", "record_bytes")).alias("places"))
    return frames.mapInPandas(read, RECORD)


def seek_table(path: str) -> list[tuple[int, int]]:
    """Packed and unpacked size of each frame of a bundle, read from its end."""
    system, name = _open(path)
    with system.open_input_file(name) as source:
        end = source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if magic != SEEKABLE or flags:
            raise ValueError(f"{path} has no seek table of the expected form")
        return list(struct.iter_unpack("<II", source.read_at(8 * count, end - 9 - 8 * count)))
