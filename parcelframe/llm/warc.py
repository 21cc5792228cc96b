"""Web archives: write pages as WARC records, and read archives back record by record.

A reader that starts in the middle of a file can't tell a record from text inside a payload that
looks like one. So every place with the magic text counts as a candidate only, and states by its
declared length where its successor must lie. What can be reached from the start of the file by
these links is a record; everything else is payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.llm.corpus import broadcast_if_small, stored

MAGIC = "WARC/1."
END = "\r\n\r\n"  # ends a header, and every record after its content
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers state it: 40 bits at a time become 8 digits."""
    sha1 = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), HEX_DIGITS, BASE32_DIGITS)


def with_revisits(spark: SparkSession, pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with their payload, its digest and the page that holds the same payload, if another does.

    Returns ``page_id, url, payload, payload_bytes, payload_digest, refers_to``. Of pages with equal
    payloads of at least ``min_bytes`` bytes, the one with the smallest id is referred to by the
    others. A null html is an empty payload. Pages without an id refer to nothing.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = (rows.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .withColumn("payload_digest", payload_digest(F.col("payload").cast("binary"))))
    groups = (rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    first = broadcast_if_small(stored(spark, groups, "payloads"))
    return (rows.join(first, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))).drop("first_id"))


def _record_id(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def write_warc(pages: DataFrame, path: str) -> None:
    """Write one record per page of :func:`with_revisits` to the new folder ``path``.

    A page that refers to another becomes a ``revisit`` record without payload; its HTTP header still
    states the payload's length. Every other page is a ``response`` record. Each task writes a file.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    content = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = _lines(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record_id("page_id")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Refers-To", _record_id("refers_to")),
        ("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(content).cast("string")))
    (pages.select(F.concat(F.lit(f"{MAGIC}1\r\n"), head, F.lit(END), content))
     .write.option("lineSep", END).text(path))


def _field(head: str, name: str) -> Column:
    """A header field's value, or null."""
    value = F.regexp_extract(F.col(head), rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """All texts that follow the magic: their file, their place in it and their declared length.

    The text source cuts files at the magic and deals their parts out to tasks. The rows are stored, as
    another read might cut the files elsewhere.
    """
    text = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|$)", 1)
    return stored(spark, text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.octet_length("value").cast("long").alias("size"),
        (F.octet_length(head) + len(MAGIC) + 2 * len(END) + F.when(length != "", length).cast("long")).alias("declared"),
        F.col("value").cast("binary").alias("body")), "candidates")


def _reached(spark: SparkSession, jumps: DataFrame, start: DataFrame) -> DataFrame:
    """Pointer jumping: all ``(file, at)`` that lead on from ``start`` by ``jumps`` (file, at, to).

    Each step doubles the length of the jumps, so their number grows with its logarithm.
    """
    reached, before = stored(spark, start, "reached"), -1
    while (now := reached.count()) > before:
        before = now
        landed = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at")).where("at IS NOT NULL")
        reached = stored(spark, reached.union(landed).distinct(), "reached")
        further = jumps.select("file", F.col("at").alias("from"), F.col("to").alias("at"))
        jumps = stored(spark, further.join(jumps, ["file", "at"]).select("file", F.col("from").alias("at"), "to"), "jumps")
    return reached


def _misfits(spark: SparkSession, candidates: DataFrame) -> DataFrame:
    """Candidates that aren't a whole record by themselves: ``row``, and the ``owner`` of their text.

    A link usually leads to the next candidate. Only the others need to be followed: the candidates that
    such a link from a true record skips lie inside its payload. ``owner`` is null where a file is
    damaged: in the record whose link leads nowhere, and in all that follows.
    """
    order = Window.partitionBy("file").orderBy("block", "row")
    ahead = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    behind = order.rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(behind), F.lit(0)) - len(MAGIC)
    placed = (candidates.select("file", "block", "row", "size", "declared").withColumn("at", at)
              .withColumn("next", F.col("at") + len(MAGIC) + F.col("size"))
              .withColumn("last", F.lead("row").over(order).isNull())
              .withColumn("end", F.col("at") + F.col("declared")))
    odd = (F.col("at") < 0) | F.coalesce(F.col("end") != F.col("next"), F.lit(True))
    placed = stored(spark, placed.withColumn("odd", odd).withColumn(
        "stop", F.first(F.when(F.col("odd") & (F.col("at") >= 0), F.col("at")), ignorenulls=True).over(ahead)), "places")
    links = placed.where("odd AND at >= 0").select("file", "at", "end")
    targets = placed.where("at >= 0").select("file", F.col("at").alias("end"), "stop", F.lit(True).alias("found"))
    finish = placed.where("last").select("file", F.col("next").alias("end"), F.lit(True).alias("finished"))
    links = stored(spark, links.join(targets, ["file", "end"], "left").join(finish, ["file", "end"], "left"), "links")
    if placed.where("odd AND (at >= 0 OR size > 0)").isEmpty():
        return placed.where("at < 0").select("row", F.lit(None).cast("long").alias("owner"))
    start = placed.where("at = 0 AND stop IS NOT NULL").select("file", F.col("stop").alias("at"))
    jumps = links.where("found").select("file", "at", F.col("stop").alias("to"))
    true = (_reached(spark, jumps, start).join(links, ["file", "at"])
            .select("file", "at", F.when(F.col("found") | F.col("finished"), F.col("end")).alias("until")))
    damaged = F.struct("at", F.lit((1 << 63) - 1).alias("until"), F.lit(False).alias("whole"))
    record = (F.when(F.col("true") & F.col("until").isNotNull(), F.struct("at", "until", F.lit(True).alias("whole")))
              .when(F.col("true") | ((F.col("at") < 0) & (F.col("size") > 0)), damaged))
    owned = (placed.join(true.withColumn("true", F.lit(True)), ["file", "at"], "left")
             .withColumn("record", F.last(record, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    inside = (F.col("at") < 0) | (F.col("at") < F.col("record.until"))
    return owned.where(inside).select("row", F.when(F.col("record.whole"), F.col("record.at")).alias("owner"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder: ``type, record_id, uri, refers_to, digest, http, payload``.

    ``http`` is the HTTP header of the record and ``payload`` what follows it, as bytes; a record without
    HTTP header has all its content as payload. Text in a payload that looks like a record stays payload.
    A file that doesn't start with a record has none; where a record is damaged or cut off, it and the rest
    of its file are left out.
    """
    candidates = _candidates(spark, path)
    misfits = broadcast_if_small(stored(spark, _misfits(spark, candidates), "misfits"))
    whole = candidates.join(misfits, "row", "left_anti").select("body")
    parts = (candidates.join(misfits.where("owner IS NOT NULL"), "row").groupBy("file", "owner")
             .agg(F.sort_array(F.collect_list(F.struct("block", "row", "body"))).alias("parts")))
    joined = F.aggregate("parts", F.lit(b""), lambda text, part: F.concat(text, F.lit(MAGIC.encode()), part["body"]))
    bodies = whole.union(parts.select(F.substring(joined, len(MAGIC) + 1, (1 << 31) - 1)))
    return _parsed(bodies)


def _after(content: str, head: str) -> Column:
    """The bytes behind a header and its empty line."""
    return F.expr(f"substring({content}, octet_length({head}) + {len(END) + 1})")


def _parsed(bodies: DataFrame) -> DataFrame:
    records = (bodies.withColumn("head", F.substring_index(F.col("body").cast("string"), END, 1))
               .withColumn("content", F.expr(f"substring(body, octet_length(head) + {len(END) + 1}, "
                                             f"octet_length(body) - octet_length(head) - {2 * len(END)})")))
    is_http = F.coalesce(_field("head", "Content-Type").startswith("application/http"), F.lit(False))
    records = records.withColumn("http", F.when(is_http, F.substring_index(F.col("content").cast("string"), END, 1)))
    return records.select(
        _field("head", "WARC-Type").alias("type"), _field("head", "WARC-Record-ID").alias("record_id"),
        _field("head", "WARC-Target-URI").alias("uri"), _field("head", "WARC-Refers-To").alias("refers_to"),
        _field("head", "WARC-Payload-Digest").alias("digest"), "http",
        F.when(is_http, _after("content", "http")).otherwise(F.col("content")).alias("payload"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Per record of :func:`write_warc`: the page, length and digest of its payload, and what it refers to.

    Lengths and digests of responses are taken from the payload that was read.
    """
    revisit = F.col("type") == "revisit"
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, _field("http", "Content-Length").cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
