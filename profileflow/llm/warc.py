"""WARC archives of web pages, written and read by Spark's own file tasks.

Reading cuts the files at every record mark and so finds each place where a
record might begin, inside page contents too. A record's declared length says
where the next one begins. Only what can be reached from the start of its file
along these pointers is a record; the rest is content that looks like one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.plans.graph import stored

MARK = "WARC/1."
END = "\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(id, refers_to) of the `pages` (id, digest, bytes) whose payload a page with a smaller id has too.

    Payloads under `least_bytes` are not compared.
    """
    pages = pages.where(F.col("bytes") >= least_bytes)
    first = pages.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return pages.join(first, "digest").where("id != refers_to").select("id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 100, compression: str | None = None) -> None:
    """Write a record for every row of `pages` under the folder `path`, one archive file per task.

    Of equal payloads of at least `least_bytes` bytes, that with the smallest
    id is a response and the others are revisits that refer to it, without
    content. A null payload is empty. Rows that repeat an id are of one type.
    Line ends inside a URL are escaped.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    again = stored(revisits(pages.select("id", "digest", "bytes"), least_bytes), "revisits")
    pages = pages.join(again, "id", "left")
    content = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": F.format_string("<urn:page:%d>", "id"),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": url,
        "WARC-Refers-To": F.format_string("<urn:page:%d>", F.col("refers_to")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Payload-Length": F.col("bytes").cast("string"),
        "Content-Type": F.lit("text/html"),
        "Content-Length": F.octet_length(content).cast("string"),
    }
    present = {"WARC-Refers-To": F.col("refers_to").isNotNull(), "WARC-Record-ID": F.col("id").isNotNull()}
    lines = [F.when(present.get(k, v.isNotNull()), F.concat(F.lit(f"{k}: "), v)) for k, v in fields.items()]
    record = F.concat(F.concat_ws("\r\n", F.lit(f"{MARK}0"), *lines), F.lit(END), content)
    writer = pages.select(record.alias("value")).write.option("lineSep", END)
    (writer.option("compression", compression) if compression else writer).text(path)


def candidates(spark: SparkSession, path: str, with_content: bool) -> DataFrame:
    """What follows each record mark in the archives under `path`, read as far as it looks like a record.

    payload_bytes and payload_digest are null where another mark cuts the
    payload short.
    """
    chunks = spark.read.option("lineSep", MARK).text(path)
    chunks = chunks.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")
    chunks = chunks.withColumns({"size": F.octet_length("value").cast("bigint"), "head": F.substring_index("value", END, 1)})
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    chunks = chunks.withColumns({"head_size": F.octet_length("head").cast("bigint"), "length": field("Content-Length").try_cast("bigint")})
    chunks = chunks.withColumn("length", F.expr("if(head_size < size and length >= 0, length, null)"))
    payload = F.expr(f"if(size >= head_size + {len(END)} + length, substring(cast(value as binary), cast(head_size + {len(END) + 1} as int), cast(length as int)), null)")
    known = {"type": field("WARC-Type"), "record_id": field("WARC-Record-ID"), "url": field("WARC-Target-URI"), "refers_to": field("WARC-Refers-To"), "stated_digest": field("WARC-Payload-Digest"), "stated_bytes": field("WARC-Payload-Length").try_cast("bigint")}
    chunks = chunks.withColumn("payload", payload).select(
        "file", "block", "row", "size", "head_size", "length", *[v.alias(k) for k, v in known.items()],
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        *([F.col("value").cast("binary").alias("content")] if with_content else []),
    )
    return stored(chunks, "candidates")


def reachable(places: DataFrame) -> DataFrame:
    """(file, offset) of the `places` (file, offset, next) that are reached from offset 0 of their file.

    Where a place points to the one behind it, as almost all do, they form a
    run. Pointer jumping over the runs doubles the distance covered each time.
    """
    in_file = Window.partitionBy("file").orderBy("offset")
    places = places.withColumns({"before": F.lag("next").over(in_file), "behind": F.lead("offset").over(in_file)})
    jumps = places.where("next != behind").select("file", F.col("next").alias("offset")).distinct().withColumn("landing", F.lit(True))
    places = places.join(jumps, ["file", "offset"], "left")
    start = F.when(F.col("landing") | (F.col("offset") == 0) | ~F.col("before").eqNullSafe(F.col("offset")), F.col("offset"))
    places = stored(places.select("file", "offset", "next", F.last(start, ignorenulls=True).over(in_file).alias("run")), "runs")
    pointers = places.groupBy("file", "run").agg(F.max_by("next", "offset").alias("to"))
    pointers = stored(pointers.join(pointers.select("file", F.col("run").alias("to")), ["file", "to"], "left_semi").select("file", "run", "to"), "pointers")
    reached = stored(places.where("run = 0").select("file", "run").distinct(), "reached")
    while not pointers.isEmpty():
        more = reached.join(pointers, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = stored(reached.union(more).distinct(), "reached")
        pointers = stored(pointers.join(pointers.toDF("file", "to", "then"), ["file", "to"]).select("file", "run", F.col("then").alias("to")), "pointers")
    return places.join(reached, ["file", "run"], "left_semi").select("file", "offset")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives under `path`, plain or compressed.

    Columns: file, offset, type, record_id, url, refers_to, stated_digest and
    stated_bytes (from the header; null if absent), payload_bytes and
    payload_digest (SHA-256) of the content as read, and the payload itself
    unless `with_payload` is false. What follows a damaged header cannot be
    reached and is left out. An archive without records gives no rows.
    """
    found = candidates(spark, path, with_payload)
    blocks = found.groupBy("file", "block").agg(F.sum(F.col("size") + len(MARK)).alias("bytes"))
    blocks = blocks.select("file", "block", (F.sum("bytes").over(Window.partitionBy("file").orderBy("block")) - F.col("bytes")).alias("from"))
    inside = F.sum(F.col("size") + len(MARK)).over(Window.partitionBy("file", "block").orderBy("row")) - F.col("size") - 2 * len(MARK)
    slim = found.drop("content").withColumn("inside", inside)
    # What stands before the first mark of a file gets a negative offset and is no record.
    slim = slim.join(blocks, ["file", "block"]).withColumn("offset", F.col("from") + F.col("inside")).drop("from", "inside").where("offset >= 0")
    slim = stored(slim.withColumn("next", F.expr(f"offset + {len(MARK)} + head_size + length + {2 * len(END)}")), "places")
    records = reachable(slim.select("file", "offset", "next")).withColumn("record", F.col("offset"))
    owner = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    slim = stored(slim.join(records, ["file", "offset"], "left").withColumn("owner", owner), "owners")
    cut = slim.where("record is not null and length is not null and payload_bytes is null").select("file", F.col("record").alias("owner"))
    if not with_payload and not cut.isEmpty():
        return read_archives(spark, path).drop("payload")
    columns = ["file", "offset", "type", "record_id", "url", "refers_to", "stated_digest", "stated_bytes", "payload_bytes", "payload_digest"]
    whole = slim.where("record is not null and payload_bytes is not null")
    if not with_payload:
        return whole.select(*columns)
    payload = lambda c: F.expr(f"substring({c}, cast(head_size + {len(END) + 1} as int), cast(length as int))")
    key = ["file", "block", "row"]
    contents = found.select(*key, "content")
    whole = whole.join(contents, key).select(*columns, payload("content").alias("payload"))
    parts = slim.join(cut, ["file", "owner"], "left_semi").select(*key, "owner", "offset").join(contents, key)
    joined = F.aggregate(F.sort_array(F.collect_list(F.struct("offset", "content"))), F.lit(b""), lambda done, x: F.concat(done, F.lit(MARK.encode()), x["content"]))
    parts = parts.groupBy("file", "owner").agg(joined.alias("content")).withColumn("content", F.expr(f"substring(content, {len(MARK) + 1})"))
    parts = slim.where("record is not null").drop("payload_bytes", "payload_digest").join(parts, ["file", "owner"]).withColumn("payload", payload("content"))
    parts = parts.where("octet_length(payload) = length").withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha2("payload", 256)})
    return whole.unionByName(parts.select(*columns, "payload"))
