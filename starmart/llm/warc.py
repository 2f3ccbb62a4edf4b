"""WARC archives written and read with Spark's text source.

Writing stores each distinct payload once; further pages with it become revisit
records.  Reading cuts files at every ``WARC/1.0`` line, which may also occur
inside a payload, so a cut is only a candidate record.  Each candidate knows the
offset of its successor from its Content-Length.  Candidates that follow one
another are merged into runs, and pointer jumping over the runs from the start
of each file keeps what the chain of records reaches.  Large files are read in
splits by many tasks.

Defined cases: a null payload is empty; pages that repeat the largest id of
their payload are all responses; an empty table gives archives without records;
a truncated last record ends its file's chain and keeps the bytes it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored
from starmart.sources.raw import work_dir

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32, which needs no padding for 160 bits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str, url: str, payload: str, least_bytes: int = 0) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest key is the response; the others refer to it.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), body.alias("body"),
        sha1_base32(body.cast("binary")).alias("digest"),
    )
    counted = rows.where(F.octet_length("body") >= least_bytes).groupBy("digest")
    firsts = counted.agg(F.max("key").alias("first"), F.min("key").alias("least"), F.bool_or(F.isnull("key")).alias("unnamed"))
    firsts = firsts.where("first <> least or unnamed")
    rows = rows.join(stored(firsts.select("digest", "first"), "repeated-payloads"), "digest", "left")
    revisits = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    http = F.concat(F.lit(HTTP), F.octet_length("body"), F.lit(GAP))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    head = F.concat(
        F.lit("WARC-Record-ID: "), name("key"), F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", ""),
        F.lit("\r\nWARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest", F.lit("\r\nContent-Type: application/http; msgtype=response\r\n"),
    )
    profile = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
    revisit = F.concat(
        F.lit(f"{MAGIC}WARC-Type: revisit\r\nWARC-Profile: {profile}\r\nWARC-Refers-To: "), name("first"), head,
        F.lit("Content-Length: 0" + GAP),
    )
    response = F.concat(
        F.lit(f"{MAGIC}WARC-Type: response\r\n"), head, F.lit("Content-Length: "),
        F.octet_length(http) + F.octet_length("body"), F.lit(GAP), http, "body",
    )
    rows.select(F.when(revisits, revisit).otherwise(response)).write.option("lineSep", GAP).text(path)


def _candidates(files: DataFrame) -> DataFrame:
    """Offset, successor and run of every place that looks like a record.

    ``files`` has one row per cut, in file order within each split.  Windows
    cover one split, or the few splits of a file.
    """
    split = Window.partitionBy("file", "block").orderBy("place")
    before = F.sum("size").over(split.rowsBetween(Window.unboundedPreceding, -1))
    rows = files.withColumn("inside", F.coalesce(before, F.lit(0)))
    blocks = files.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
    earlier = F.sum("bytes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", F.coalesce(earlier, F.lit(0)).alias("base"))
    rows = rows.join(blocks, ["file", "block"]).withColumn("at", F.col("base") + F.col("inside") - len(MAGIC))
    rows = rows.where("at >= 0").withColumn("next", F.col("at") + F.col("reach"))
    follows = F.coalesce(F.lag("next").over(split) == F.col("at"), F.lit(False))
    rows = rows.withColumn("starts", F.when(follows, None).otherwise(F.col("at")))
    return rows.withColumn("run", F.max("starts").over(split)).drop("starts", "inside", "base", "size", "reach")


def _reached(rows: DataFrame) -> DataFrame:
    """``(file, run, entry)``: where the chain of records from each file's start enters each run."""
    ends = rows.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    steps = ends.join(rows.select("file", "at", F.col("run").alias("to")), ["file", "at"])
    steps = stored(steps.select("file", "run", "to", F.col("at").alias("entry")), "record-runs")
    reached = stored(rows.where("at = 0").select("file", "run", F.col("at").alias("entry")), "reached-runs")
    while not steps.isEmpty():
        further = reached.join(steps.withColumnRenamed("entry", "e"), ["file", "run"])
        further = further.select("file", F.col("to").alias("run"), F.col("e").alias("entry"))
        reached = stored(reached.unionByName(further).distinct(), "reached-runs")
        after = steps.select("file", F.col("run").alias("to"), F.col("to").alias("far"), F.col("entry").alias("e"))
        steps = stored(steps.join(after, ["file", "to"]).select("file", "run", F.col("far").alias("to"), F.col("e").alias("entry")), "record-runs")
    return reached


def _cuts(spark: SparkSession, path: str) -> DataFrame:
    """The text after every magic line, with its split and its order there."""
    rows = spark.read.option("lineSep", MAGIC).text(path)
    return rows.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"), "value",
    )


def _parsed(rows: DataFrame) -> DataFrame:
    """Header fields and payload of the records in column ``value``."""
    head = F.substring_index("value", GAP, 1)
    field = lambda name, pattern: F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:\s*{pattern}", 1)
    length = F.expr("try_cast(_length as bigint)")
    body = F.substring(F.col("value").cast("binary"), F.octet_length(head) + len(GAP) + 1, F.col("_length").cast("int"))
    http = F.substring_index(F.col("_body").cast("string"), GAP, 1)
    payload = F.when(F.col("type") == "response", F.expr("substring(_body, _http + 1)")).otherwise(F.col("_body"))
    rows = rows.withColumns(
        {
            "type": field("WARC-Type", "([a-z]+)"), "record_id": field("WARC-Record-ID", "<([^>]*)>"),
            "refers_to": field("WARC-Refers-To", "<([^>]*)>"), "_length": field("Content-Length", r"([0-9]{1,10})(?=\r\n|$)"),
        }
    ).withColumn("_length", length)
    rows = rows.withColumn("reach", len(MAGIC) + F.octet_length(head) + 2 * len(GAP) + F.col("_length"))
    rows = rows.withColumn("_body", body).withColumn("_http", F.octet_length(http) + len(GAP))
    return rows.withColumn("payload", payload).drop("_length", "_body", "_http", "value")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records: ``record_id``, ``type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``.

    A revisit record has the values of the payload it refers to.
    """
    summary = lambda rows: rows.withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": sha1_base32(F.col("payload"))}
    ).drop("payload")
    scanned = stored(summary(_parsed(_cuts(spark, path))), "record-candidates")
    rows = stored(_candidates(scanned), "record-offsets")
    kept = rows.join(_reached(rows), ["file", "run"]).where("at >= entry").select(*rows.columns)
    kept = stored(kept, "records")
    false_cuts = stored(rows.join(kept, ["file", "at"], "left_anti").select("file", "at"), "magic-in-payloads")
    if not false_cuts.isEmpty():
        kept = _mend(spark, path, rows, kept, false_cuts, summary)
    records = kept.select("record_id", "type", "refers_to", "payload_bytes", "payload_digest")
    full = records.where("type <> 'revisit'").dropDuplicates(["record_id"])
    full = stored(full.select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d")), "payloads")
    return records.join(full, "refers_to", "left").select(
        "record_id", "type", "refers_to", F.coalesce("b", "payload_bytes").alias("payload_bytes"),
        F.coalesce("d", "payload_digest").alias("payload_digest"),
    )


def _mend(spark, path, rows, kept, false_cuts, summary) -> DataFrame:
    """Join the pieces of payloads that hold magic lines, and only those, and parse them again."""
    marks = false_cuts.withColumn("own", F.lit(None).cast("long"))
    heads = kept.select("file", "at", F.col("at").alias("own"))
    order = Window.partitionBy("file").orderBy("at")
    owners = marks.unionByName(heads).withColumn("own", F.last("own", ignorenulls=True).over(order))
    torn = owners.where("own <> at").select("file", "own").distinct()
    pieces = stored(owners.join(torn, ["file", "own"]), "torn-records")
    texts = _cuts(spark, path).join(pieces.select("file").distinct(), "file", "left_semi")
    split = Window.partitionBy("file", "block").orderBy("place")
    numbered = lambda t: t.withColumn("n", F.row_number().over(split) + F.when(F.col("block") == 0, -1).otherwise(0))
    at = rows.withColumn("n", F.row_number().over(split)).select("file", "block", "n", "at")
    found = numbered(texts).join(at, ["file", "block", "n"]).join(pieces, ["file", "at"])
    whole = found.groupBy("file", "own").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("v"))
    whole = summary(_parsed(whole.select("file", F.col("own").alias("at"), F.array_join("v.value", MAGIC).alias("value"))))
    columns = ["file", "at", "record_id", "type", "refers_to", "payload_bytes", "payload_digest"]
    return kept.join(torn.withColumnRenamed("own", "at"), ["file", "at"], "left_anti").select(columns).unionByName(whole.select(columns))


def archived_pages(spark: SparkSession, folder: str, path: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Archive all pages as WARC files and report every record as read back from them."""
    path = path or work_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path, "page_id", "url", "html", least_bytes)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", number("refers_to")).alias("refers_to"),
    )
