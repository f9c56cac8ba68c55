"""WARC archives of web pages, and a merged index of all captures.

Archives are written and read by Spark's text source, so they can lie in any file system that Spark
knows and large ones are read in splits. Every record names the write it belongs to in its first
header line; that line tells records apart, whatever a payload holds.

Each archive is a run of captures. The index takes every run in order of URL key and time and
merges the runs with a loser tree, range by range of the whole key space, so the histories of all
URLs come out in one global order.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmerge.llm.batches import for_join
from fleetmerge.session import new_stage_folder, stage
from fleetmerge.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
INDEX_ROWS = 250_000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32: four digits from every 20 bits."""
    sha = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha, 1 + 5 * at, 5), 16, 32), 4, "0") for at in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with payload, digest and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, all but the one with the
    smallest ``page_id`` refer to that one. A null html is an empty payload. Rows without an id, and
    repeated rows of the first page, refer to none.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    digests = known.select("page_id", payload_digest(F.col("payload")).alias("digest"), F.octet_length("payload").alias("size"))
    firsts = digests.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = digests.where(F.col("size") >= least_bytes).join(firsts.select("digest", "first"), "digest").where("page_id != first").select("page_id", "digest", F.col("first").alias("refers_to"))
    return known.withColumn("digest", payload_digest(F.col("payload"))).join(for_join(copies.distinct(), "revisits"), ["page_id", "digest"], "left")


def utc_time(moment: Column) -> Column:
    """A timestamp as UTC text such as ``2026-01-31T09:30:00Z``, whatever the session's time zone."""
    seconds = F.make_dt_interval(secs=F.unix_timestamp(moment))
    return F.concat(F.replace((F.lit("1970-01-01").cast("timestamp_ntz") + seconds).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None) -> str:
    """Write one record per page to new archives in ``folder`` and return the id of this write.

    A page that refers to another is a ``revisit`` record without payload; its HTTP header keeps the
    payload's length. Others are ``response`` records. ``captured_at`` is by default the time of
    writing. The folder must not exist. A record's id is made of the page's id, if it has one, and the
    payload's digest.
    """
    write_id = str(uuid.uuid4())
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    record = lambda page_id: F.concat(F.lit(f"<urn:page:{write_id}:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))
    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit("\r\n\r\n"))
    head = F.concat(
        F.lit(f"{VERSION}WARC-Warcinfo-ID: <urn:uuid:{write_id}>\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(F.col("page_id"))),
        line("WARC-Date", utc_time(captured_at if captured_at is not None else F.current_timestamp())),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"), line("WARC-Refers-To", record(F.col("refers_to"))))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(size)).cast("string")),
        F.lit("\r\n"),
        http,
    )
    text = F.concat(head, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    pages.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").text(folder)
    return write_id


def read_archives(spark: SparkSession, folder: str, write_id: str) -> DataFrame:
    """The records of one write: ids, type, URL, time, digest and length of the full payload, payload.

    Digest and length are computed from the payload where the record holds it and taken from the
    headers of revisits.
    """
    first_line = f"{VERSION}WARC-Warcinfo-ID: <urn:uuid:{write_id}>\r\n"
    raw = spark.read.option("lineSep", first_line).text(folder).select("value", F.col("_metadata.file_name").alias("archive")).where("value != ''")
    parts = raw.select("archive", F.substring_index("value", "\r\n\r\n", 1).alias("head"), F.col("value").cast("binary").alias("record"))
    header = lambda name, pattern=r"([^\r]*)": F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}", 1)
    page_of = lambda name: F.nullif(header(name, r"<[^>]*:(-?\d*):[A-Z2-7]+>"), F.lit("")).cast("bigint")
    at = F.octet_length("head") + 4
    block = F.substring("record", at + 1, header("Content-Length", r"(\d+)").cast("int"))
    http = F.substring_index(F.substring(F.col("record"), at + 1, F.lit(512)).cast("string"), "\r\n\r\n", 1)
    found = parts.select(
        "archive",
        page_of("WARC-Record-ID").alias("page_id"),
        header("WARC-Type").alias("record_type"),
        page_of("WARC-Refers-To").alias("refers_to"),
        F.nullif(header("WARC-Target-URI"), F.lit("")).alias("url"),
        header("WARC-Date").alias("captured_at"),
        header("WARC-Payload-Digest", r"sha1:([A-Z2-7]*)").alias("stated_digest"),
        F.regexp_extract(http, r"Content-Length: (\d+)", 1).cast("bigint").alias("stated_bytes"),
        F.substring(block, F.octet_length(http) + 5, F.octet_length(block)).alias("payload"),
    )
    revisit = F.col("record_type") == "revisit"
    return found.select(
        "archive",
        "page_id",
        "record_type",
        "refers_to",
        "url",
        "captured_at",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        "payload",
    )


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels from the right, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:
        return (url or "").lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match.

    After the winner is taken, only the matches on its run's way to the top are played again. Of
    equal entries, the one of the earlier run comes first.
    """
    count = max(1, len(runs))
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources] or [None]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merged_index(captures: DataFrame) -> DataFrame:
    """Every capture in the global order of URL key, time and id, as ``index_part, index_row``.

    ``captures`` (``archive, url, captured_at, page_id, record_no``) is a stored table; ``record_no`` tells
    captures apart, also those with equal or no page ids. The key space is cut
    into ranges of about ``INDEX_ROWS`` captures; a URL with more spans several ranges by time. A
    range holds a piece of each archive's sorted run. Null URLs come first.
    """
    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")(F.coalesce("url", F.lit("")))
    keyed = captures.select("archive", key.alias("url_key"), "captured_at", "page_id", "record_no")
    order = ["url_key", "captured_at", "page_id", "record_no"]
    spread = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = keyed.repartitionByRange(max(spread, captures.count() // INDEX_ROWS), *order).sortWithinPartitions("archive", *order)
    names = [*order, "index_part", "index_row"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for archive, *entry in zip(*(column.to_pylist() for column in batch.columns)):
                key, time, page_id, record_no = entry
                runs.setdefault(archive, []).append((key, time, page_id is not None, page_id or 0, record_no))
        merged = [(key, time, page_id if known else None, record_no) for key, time, known, page_id, record_no in merge_runs(list(runs.values()))]
        if merged:
            part = TaskContext.get().partitionId()
            columns = [*map(list, zip(*merged)), [part] * len(merged), list(range(len(merged)))]
            yield pa.RecordBatch.from_pydict(dict(zip(names, columns)))

    return ranges.mapInArrow(merge, "url_key string, captured_at string, page_id bigint, record_no bigint, index_part bigint, index_row bigint")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and give each record its place in the index.

    There is one row per row of ``pages``, also where ids repeat or are null.
    """
    folder = new_stage_folder(spark, "warc")
    write_id = write_archives(mark_revisits(read_table(spark, root, "pages")), folder)
    records = stage(read_archives(spark, folder, write_id).drop("payload").withColumn("record_no", F.monotonically_increasing_id()), "captures")
    index = merged_index(records)
    return records.join(index.select("record_no", "url_key", "index_part", "index_row"), "record_no").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "url_key", "index_part", "index_row")
