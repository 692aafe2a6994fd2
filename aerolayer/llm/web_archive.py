"""WARC archives of web pages, and one index over all of them in order of address and time.

Every archive yields a run of captures, sorted on its own.  The runs are cut at
common addresses, and each range is merged by a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolayer.llm.byte_files import read_files, write_units
from aerolayer.llm.storage import fresh_folder, written

#: Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 4000
RECORD_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD = "urn:page:"
CAPTURE = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, position long"
)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Of equal payloads of at least 1000 bytes, that with the largest id is
    stored and the others refer to it.  A null payload is an empty one; control
    characters and spaces are left out of addresses.  Rows without a
    ``page_id`` have no record.  The time of capture is that of the writing.
    """
    rows = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    rows = rows.withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    shared = rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    rows = rows.join(written(shared.where("n > 1").drop("n"), "shared-payloads"), "digest", "left")
    again = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False)) & (F.col("bytes") >= LEAST_SHARED_BYTES)
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(f"<{_RECORD}"), "page_id", F.lit(">")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", "url"),
        line("WARC-Payload-Digest", F.lit("sha1:"), "digest"),
        line("X-Payload-Length", "bytes"),
        F.when(
            again,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.lit(f"<{_RECORD}"), "stored", F.lit(">")),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.lit(len(_HTTP)) + F.when(again, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n" + _HTTP),
    )
    records = rows.select(F.concat(head, F.when(again, "").otherwise(F.col("html"))).alias("record"))
    write_units(records, "record", folder, RECORD_END, RECORDS_PER_FILE, "gzip")


def url_key(url: str) -> str:
    """The address with its host's parts in reverse, so that a site's pages sort together."""
    host, slash, path = url.rpartition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def captures(data: bytes, archive: str) -> list[tuple]:
    """The sorted run of captures in one archive, each payload checked against its digest."""
    run, at = [], 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(x.split(": ", 1) for x in data[at:body].decode().split("\r\n")[1:] if x)
        end = body + int(fields["Content-Length"])
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        number = lambda name: int(fields[name].strip("<>").removeprefix(_RECORD))
        payload = memoryview(data)[data.index(b"\r\n\r\n", body) + 4 : end]
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record at {at} of {archive}: its payload does not match its digest")
        refers_to = number("WARC-Refers-To") if kind == "revisit" else None
        run.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], number("WARC-Record-ID"), int(fields["X-Payload-Length"]), digest, kind, refers_to, archive, at))
        at = end + len(RECORD_END)
    return sorted(run, key=lambda c: c[:3])


def merged(runs: list[list], key: Callable) -> Iterator:
    """Merge sorted runs by a loser tree: each next row costs one path of comparisons."""
    k = len(runs)
    fronts = [iter(run) for run in runs]
    rows = [next(front, None) for front in fronts]
    keys = [(row is None, key(row) if row is not None else ()) for row in rows]
    losers = [-1] * k

    def climb(run: int) -> int:
        """Play ``run`` upwards; every inner node keeps the loser, the winner comes out."""
        node = (run + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = max((climb(run) for run in range(k)), default=-1)
    while k and rows[winner] is not None:
        yield rows[winner]
        rows[winner] = next(fronts[winner], None)
        keys[winner] = (rows[winner] is None, key(rows[winner]) if rows[winner] is not None else ())
        winner = climb(winner)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives, ordered by address key, time and page."""
    names = [part.split()[0] for part in CAPTURE.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = pd.DataFrame(captures(gzip.decompress(content), path), columns=names)
                yield run.astype({"refers_to": "Int64"})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame(columns=names)]).astype({"refers_to": "Int64"})
        runs = [list(run.itertuples(index=False, name=None)) for _, run in rows.groupby("archive", sort=False)]
        yield pd.DataFrame(list(merged(runs, lambda c: c[:3])), columns=names).astype({"refers_to": "Int64"})

    order = ["url_key", "captured_at", "page_id"]
    runs = written(read_files(spark, folder).mapInPandas(read, CAPTURE), "capture-runs")
    # Whole archives stay in order within each range of addresses; only index rows move.
    return runs.repartitionByRange(*order).sortWithinPartitions("archive", *order).mapInPandas(merge, CAPTURE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report each as read back through the index."""
    archives = fresh_folder(spark, "web-archive")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return capture_index(spark, archives).drop("archive", "position")
