"""Writes web pages as WARC archives and reads archives of any size back.

Pages with equal payloads are stored once: the one with the smallest id is a
response, the others are revisits that refer to it.

A payload or an address may itself hold the marker that begins a record.
Reading therefore cuts the files at every marker and takes each piece for a
candidate, whose header tells where its successor begins. Starting from the
beginning of each file, the successors are followed by pointer jumping, which
doubles the steps in every round; candidates that are never reached are parts
of a record and go back into the one before them. Large files are read by many
tasks. A wrong length costs its own record only, which is marked.

Null payloads count as empty, null ids and addresses are written as nothing.
Rows that repeat both id and payload share a role. No pages give no records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import bound_batches
from riskloom.llm.groups import with_group_facts
from riskloom.llm.membership import attach_few
from riskloom.session import ensure_checkpoint_dir, fresh_dir

MARK = "WARC/1."
RECORD_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(id_: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(id_.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, compression: str = "gzip") -> None:
    """One record per row of ``pages``; payloads under ``least_bytes`` never become revisits."""
    pages = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"),
                         F.coalesce(payload_col, F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", base32_sha1(F.col("payload"))).withColumn("_key", F.xxhash64("id", "digest"))
    equal = with_group_facts(pages.where(F.octet_length("payload") >= least_bytes).select("id", "digest", "_key"),
                             ["digest"], {"refers_to": F.col("id")})
    revisits = equal.where("group_size > 1 and id <> refers_to").select("_key", "refers_to").distinct().checkpoint()
    told = attach_few(pages, "_key", revisits)
    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.octet_length("payload"), F.lit(RECORD_END), F.when(again, "").otherwise(F.col("payload")))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = told.select("*", block.alias("block")).select(F.concat(
        F.lit(MARK + "1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _urn(F.col("id")), F.lit(f"\r\nWARC-Date: {now}\r\nWARC-Target-URI: "),
        F.regexp_replace("url", r"[\r\n]", " "), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), _urn(F.col("refers_to"))))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit(RECORD_END), F.col("block")))
    record.write.option("lineSep", RECORD_END).option("compression", compression).text(path)


def _place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds how many bytes of its stretch of the file stand before each piece."""
    stretch, before = None, 0
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column("piece").to_pylist()], dtype=np.int64) + len(MARK)
        places = np.empty(len(sizes), dtype=np.int64)
        for i, own in enumerate(zip(batch.column("file").to_pylist(), batch.column("stretch").to_pylist())):
            if own != stretch:
                stretch, before = own, 0
            places[i] = before
            before += int(sizes[i])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """``file, stretch, place, piece``: what follows each marker, and where in its stretch of the file.

    A stretch is what one task reads of a file. The text before the first marker is left out.
    """
    lines = spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("stretch"),
        F.col("value").cast("binary").alias("piece"))
    return lines.mapInArrow(_place_pieces, "file string, stretch long, piece binary, place long") \
                .where("stretch > 0 or place > 0")


def _header(text: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(text, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _candidates(pieces: DataFrame) -> DataFrame:
    """``file, stretch, place, at, to, size`` of each piece, without its text.

    ``at`` is where its marker stands in the file, ``to`` where its successor
    begins, if its header tells, and ``size`` that of the file. A header that
    holds the marker itself goes on in the next pieces, up to the first with a
    blank line.
    """
    text = F.substring_index(F.col("piece").cast("string"), RECORD_END, 1)
    ended = F.octet_length(text) < F.octet_length("piece")
    heads = pieces.select("file", "stretch", "place", (F.octet_length("piece") + len(MARK)).alias("long"),
                          _header(text, "Content-Length").alias("length"),
                          F.when(ended, len(MARK) + F.octet_length(text)).alias("end")).checkpoint()
    # Only the first stretch begins with text before a marker, which is empty in a sound file.
    ends = heads.groupBy("file", "stretch").agg(F.max(F.col("place") + F.col("long")).alias("_end"))
    whole = Window.partitionBy("file").orderBy("stretch")
    starts = ends.select("file", "stretch", (F.sum("_end").over(whole) - F.col("_end") - len(MARK)).alias("_start"),
                         (F.sum("_end").over(Window.partitionBy("file")) - len(MARK)).alias("size"))
    heads = heads.join(starts, ["file", "stretch"]).withColumn("at", F.col("_start") + F.col("place")) \
                 .withColumn("end", F.col("at") + F.col("end"))
    files = heads.where("end is null").select("file").distinct()
    onward = Window.partitionBy("file").orderBy(F.desc("at"))
    told = F.last(F.when(F.col("length").isNotNull(), F.struct("at", "length")), ignorenulls=True).over(onward)
    joined = heads.join(files, "file", "left_semi").withColumn("_told", told) \
                  .withColumn("end", F.last("end", ignorenulls=True).over(onward)) \
                  .withColumn("length", F.when(F.col("_told.at") < F.col("end"), F.col("_told.length"))).drop("_told")
    length = F.try_to_number("length", F.lit("9" * 18)).cast("long")
    return heads.join(files, "file", "left_anti").unionByName(joined).select(
        "file", "stretch", "place", "at", (F.col("end") + 2 * len(RECORD_END) + length).alias("to"), "size")


def reached(steps: DataFrame) -> DataFrame:
    """Those of ``steps`` (``file, run, to_run, seen``) to which a chain leads from one that is ``seen``."""
    ensure_checkpoint_dir(steps.sparkSession)
    known = steps.select("file", "run", "to_run", "seen").checkpoint()
    count = known.where("seen").count()
    while True:
        found = known.where("seen and to_run is not null").select("file", F.col("to_run").alias("run"), F.lit(True).alias("_found")).distinct()
        further = known.select("file", F.col("run").alias("to_run"), F.col("to_run").alias("_further"))
        known = (known.join(found, ["file", "run"], "left").join(further, ["file", "to_run"], "left")
                      .select("file", "run", F.col("_further").alias("to_run"),
                              (F.col("seen") | F.coalesce("_found", F.lit(False))).alias("seen")).checkpoint())
        before, count = count, known.where("seen").count()
        if count == before:
            return known.where("seen").select("file", "run")


def _records(candidates: DataFrame) -> DataFrame:
    """``file, stretch, place, at, owner, sound``: the candidate that begins the record to which each belongs.

    Candidates whose successor is the very next one form a run, of which only
    the last may lead elsewhere, so the chains are followed from run to run.
    """
    order = Window.partitionBy("file").orderBy("at")
    placed = candidates.withColumn("follows", F.coalesce(F.col("to") == F.lead("at").over(order), F.lit(False))) \
                       .withColumn("_begins", ~F.lag("follows", 1, False).over(order)) \
                       .withColumn("run", F.last(F.when(F.col("_begins"), F.col("at")), ignorenulls=True).over(order)) \
                       .drop("_begins").checkpoint()
    landing = placed.select("file", F.col("at").alias("to"), F.col("run").alias("to_run"))
    # The end of a file may lack the blank line.
    ends = F.coalesce(F.col("to").between(F.col("size"), F.col("size") + len(RECORD_END)), F.lit(False))
    runs = placed.where("not follows").join(landing, ["file", "to"], "left").withColumn("sound", ends | F.col("to_run").isNotNull())
    # A record that leads nowhere has a wrong length: go on with the next candidate that leads somewhere.
    onward = Window.partitionBy("file").orderBy(F.desc("run"))
    leads = F.when(F.col("sound") | (F.col("run") < F.col("at")), F.col("run"))
    runs = runs.withColumn("_next", F.last(leads, ignorenulls=True).over(onward.rowsBetween(Window.unboundedPreceding, -1))) \
               .select("file", "run", "at", "sound", F.when(F.col("sound"), F.col("to_run")).otherwise(F.col("_next")).alias("to_run"),
                       F.when(F.col("sound"), F.col("to")).otherwise(F.col("_next")).alias("to"),
                       F.lead("run").over(onward).isNull().alias("seen")).checkpoint()
    passed = runs.join(reached(runs), ["file", "run"])
    entries = passed.where("to_run is not null").select("file", F.col("to_run").alias("run"), "to") \
                    .unionByName(passed.where("seen").select("file", "run", F.col("run").alias("to"))) \
                    .groupBy("file", "run").agg(F.min("to").alias("_entry"))
    wrong = passed.where("not sound").select("file", "run", F.col("at").alias("_wrong"))
    told = placed.join(entries, ["file", "run"], "left").join(wrong, ["file", "run"], "left")
    begins = F.when(F.col("at") >= F.col("_entry"), F.struct("at", (~F.col("at").eqNullSafe(F.col("_wrong"))).alias("sound")))
    return told.withColumn("_own", F.last(begins, ignorenulls=True).over(order)) \
               .select("file", "stretch", "place", "at", F.col("_own.at").alias("owner"), F.col("_own.sound").alias("sound"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``file, stretch, place, header, block, sound`` of every record: its header lines as text and its content.

    ``stretch`` and ``place`` tell records of a file apart and order them. A
    record whose length leads to no other record, nor to the end of the file,
    isn't ``sound``: its block is all that follows up to the next record that
    leads on. Payloads stay in the task that reads them, except those that
    hold the marker.
    """
    ensure_checkpoint_dir(spark)
    bound_batches(spark)
    pieces = _pieces(spark, path)
    owned = _records(_candidates(pieces)).checkpoint()
    cut = owned.where("at <> owner or not sound").select("file", "owner").distinct()
    key = F.xxhash64("file", "stretch", "place").alias("_key")
    parts = owned.join(cut, ["file", "owner"]).select(key, "owner", "at", "sound").checkpoint()
    placed = attach_few(pieces.withColumn("_key", key), "_key", parts)
    whole = placed.where("owner is null").select("file", "stretch", "place", "piece", F.lit(True).alias("sound"))
    joined = placed.where("owner is not null").groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("at", "stretch", "place", "piece"))).alias("_parts"), F.first("sound").alias("sound"))
    mark, first = F.lit(MARK).cast("binary"), F.element_at("_parts", 1)
    joined = joined.select("file", first["stretch"].alias("stretch"), first["place"].alias("place"), F.aggregate(
        F.slice("_parts", 2, F.size("_parts")), first["piece"],
        lambda text, part: F.concat(text, mark, part["piece"])).alias("piece"), "sound")
    records = whole.unionByName(joined).withColumn("header", F.substring_index(F.col("piece").cast("string"), RECORD_END, 1))
    start = F.octet_length("header") + len(RECORD_END) + 1
    length = F.when(F.col("sound"), _header(F.col("header"), "Content-Length").cast("int")).otherwise(F.octet_length("piece"))
    return records.select("file", "stretch", "place", "header", F.substr("piece", start, length).alias("block"), "sound")


def page_records(records: DataFrame) -> DataFrame:
    """Per sound record: its page, the size and digest of the full payload, its type and what it refers to.

    A response is measured by its payload; a revisit has none and tells both
    in its headers.
    """
    http = F.substring_index(F.col("block").cast("string"), RECORD_END, 1)
    payload = F.substr("block", F.octet_length(http) + len(RECORD_END) + 1)
    kind = _header(F.col("header"), "WARC-Type")

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(_header(F.col("header"), name), "urn:page:(.*)>", 1), F.lit("")).cast("long")

    again = kind == "revisit"
    return records.where("sound").select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(again, _header(http, "Content-Length").cast("long")).otherwise(F.octet_length(payload)).alias("payload_bytes"),
        F.when(again, F.replace(_header(F.col("header"), "WARC-Payload-Digest"), F.lit("sha1:"))).otherwise(base32_sha1(payload))
        .alias("payload_digest"),
        kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def archive_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archives ``pages`` in ``out``, a new folder by default, and lists the records read back."""
    out = out or fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out)
    return page_records(read_archives(spark, out))
