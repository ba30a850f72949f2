"""Write web pages as WARC records in ZIP packages, and read single records back.

A package holds two stored members: the records, each compressed by itself, and an
index of their places. The reader takes the ZIP directory from the end of the file
(its 64-bit form for large packages), finds both members and reads byte ranges;
nothing is extracted. Packages may lie in any store that Arrow's file systems open.

A page with the same content as another one is written as a revisit, without content.
"""

from __future__ import annotations

import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import stored
from retailflow.session import new_run_root

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Smaller payloads are always written in full.
SHARED_FROM = 100
#: Uncompressed bytes of payload after which a task begins another package.
PACKAGE_BYTES = 1 << 30

RECORD = ("record_id string, record_type string, refers_to string, url string, payload_bytes bigint, "
          "payload_digest string, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/"):
        path = "file:///" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(page_id: str, url: str | None, payload: bytes, digest: str, original: str | None) -> bytes:
    """A compressed WARC record; with ``original``, a revisit of that page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    fields = {"WARC-Type": "response" if original is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Refers-To": original and f"<urn:page:{original}>",
              "WARC-Profile": original and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    gzip = zlib.compressobj(1, zlib.DEFLATED, 31)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + gzip.flush()


def parse_record(data: bytes) -> dict:
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    page = lambda name: fields[name][10:-1] if name in fields else None
    return {"record_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "payload": payload}


def zip_members(file) -> dict[str, tuple[int, int]]:
    """First byte and length of each stored member, from the directory at the end of the file."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rindex(b"PK\x05\x06")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFFFFFF in (length, start) or count == 0xFFFF:
        file.seek(tail_at + end - 20)
        signature, _, place = struct.unpack("<4sIQ", file.read(16))
        if signature != b"PK\x06\x07":
            raise ValueError("the 64-bit directory of the package is missing")
        file.seek(place)
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_len].decode()
        extra, large = directory[at + 46 + name_len:at + 46 + name_len + extra_len], b""
        while len(extra) >= 4:
            kind, used = struct.unpack_from("<HH", extra)
            large = extra[4:4 + used] if kind == 1 else large
            extra = extra[4 + used:]
        wide = iter(struct.unpack(f"<{len(large) // 8}Q", large[:len(large) // 8 * 8]))
        plain, packed, header = (next(wide) if value == 0xFFFFFFFF else value for value in (plain, packed, header))
        if method == 0:
            file.seek(header + 26)
            members[name] = (header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + name_len + extra_len + comment_len
    return members


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write every page into packages in ``folder``; return their paths and record counts.

    Of pages with equal content of 100 bytes or more, those with the smallest id are
    written in full and the others refer to them; a NULL id counts as the largest.
    NULL content is empty. A repeated task writes a package of its own, and only
    packages of finished tasks are returned.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= SHARED_FROM).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    ready = (rows.join(stored(shared, "shared-pages"), "digest", "left")
             .select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "payload",
                     "digest", original.cast("string").alias("original")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package = None

        def finish() -> pd.DataFrame:
            stream, archive, member, path, places, _ = package
            member.close()
            archive.writestr(INDEX, "\n".join(places))
            archive.close()
            stream.close()
            return pd.DataFrame({"path": [path], "records": [len(places)]})

        for batch in batches:
            for page, link, content, digest, first in batch.itertuples(index=False, name=None):
                if package is None:
                    path = f"{folder}/{uuid.uuid4().hex}.wacz"
                    system, name = _open(path)
                    system.create_dir(name.rpartition("/")[0])
                    stream = system.open_output_stream(name)
                    archive = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    package = [stream, archive, archive.open(RECORDS, "w", force_zip64=True), path, [], [0, 0]]
                data, size = record(page, link, content, digest, first), package[5]
                package[2].write(data)
                package[4].append(json.dumps({"offset": size[0], "length": len(data)}))
                size[0] += len(data)
                size[1] += len(content)
                if size[1] >= PACKAGE_BYTES:
                    yield finish()
                    package = None
        if package:
            yield finish()

    return stored(ready.mapInPandas(write, "path string, records bigint"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the packages whose ``path`` is given.

    The payload is checked against its digest; a revisit has none, only its length.
    """
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            system, name = _open(path)
            with system.open_input_file(name) as file:
                members = zip_members(file)
                first, length = members[INDEX]
                file.seek(first)
                places = pd.DataFrame(map(json.loads, file.read(length).decode().splitlines()))
                yield places.assign(path=path, offset=places["offset"] + members[RECORDS][0])[["path", "offset", "length"]]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, places in batch.groupby("path"):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    for part in range(0, len(places), 100):
                        found = []
                        for offset, length in zip(places["offset"][part:part + 100], places["length"][part:part + 100]):
                            file.seek(offset)
                            found.append(parse_record(file.read(length)))
                        yield pd.DataFrame(found)

    places = packages.select("path").mapInPandas(locate, "path string, offset bigint, length bigint")
    records = places.repartition("path", F.floor(F.col("offset") / (1 << 24))).mapInPandas(fetch, RECORD)
    intact = (F.col("record_type") == "revisit") | (F.sha2("payload", 256) == F.col("payload_digest"))
    return records.withColumn("payload_digest", F.when(intact, F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged record "), "record_id"))))


def archived(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages and read them back; without a folder, into a new shared one."""
    return read_packages(write_packages(pages, folder or new_run_root(pages.sparkSession, "web-archive")))
