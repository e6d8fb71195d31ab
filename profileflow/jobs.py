"""Ready-made jobs over a folder of landed tables.

Each job takes a session and a folder holding ``<table>.parquet`` files
(api_responses, producer_runs, user_messages, created_users, user_writes,
events) and returns a DataFrame. Jobs that write (tables, topics, checkpoints)
do so in a fresh folder under ``spark.checkpoint.dir`` and a fresh catalog
namespace, so runs never see each other's rows. The streaming producer and
consumer take a `root` folder instead, to go on where their last run stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow import schemas
from profileflow.functions.ids import stable_message_id
from profileflow.functions.json_codec import encode_record, parse_record
from profileflow.operators import consumer as cons
from profileflow.operators import producer as prod
from profileflow.plans import reports
from profileflow.plans.producer import ProducerOutputs, encode_messages, produce_batch
from profileflow.session import new_run_dir, unique_name
from profileflow.sources.batches import read_batches, write_batch
from profileflow.sources.table import KeyedTable, count_rows as count_table_rows, ensure_table
from profileflow.sources.topic import publish, read_topic, stream_topic
from profileflow.streaming.consumer import run_table_writer, run_topic_consumer, run_users_consumer
from profileflow.streaming.producer import run_stream_producer


# Files that a stream takes into one micro-batch: a long backlog is loaded in steps, and a failure repeats only one.
FILES_PER_BATCH = 1000


# Checking SQL (DuckDB dialect) over the landed tables, registered as views
# under their own names. Each states what the job of the same name returns and
# is compared with it in the tests.

STORED_COLUMNS_SQL = ", ".join(schemas.TABLE_COLUMNS)

_PROFILE_PATH_CHECK = " AND ".join(
    f"json_exists(doc, '$.results[0]{p[1:]}')" for p in schemas.REQUIRED_PATHS
)

# Distinct requests with the producer's reject reason (null when kept) and the parsed body.
CHECKED_REQUESTS_SQL = f"""
WITH requests AS (
  SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1
), parsed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc FROM requests
)
SELECT *, CASE
  WHEN error IS NOT NULL THEN 'fetch_error'
  WHEN doc IS NULL THEN 'not_json'
  WHEN json_type(doc) <> 'OBJECT' OR coalesce(json_type(doc, '$.results'), '') <> 'ARRAY'
       OR json_array_length(doc, '$.results') = 0 THEN 'no_results'
  WHEN NOT ({_PROFILE_PATH_CHECK}) THEN 'missing_field'
END AS reason
FROM parsed
"""

# Separators of the address parts: two spaces, one space, comma and two spaces, comma and space.
_ADDRESS_SEPARATORS = ("  ", " ", ",  ", ", ")
_ADDRESS_PARTS = [
    f"coalesce(json_extract_string(doc, '$.results[0]{leaf[1:]}'), 'None')" for leaf in schemas.ADDRESS_LEAVES
]
_ADDRESS_SQL = " || ".join(
    [f"{part} || '{sep}'" for part, sep in zip(_ADDRESS_PARTS, _ADDRESS_SEPARATORS)] + [_ADDRESS_PARTS[-1]]
)

# The 11 flat fields of a kept profile, computed from the parsed body.
def _leaf_sql(name: str) -> str:
    return f"json_extract_string(doc, '$.results[0]{schemas.PROFILE_LEAVES[name][1:]}')"


FLAT_FIELDS_SQL = ",\n  ".join(
    (_ADDRESS_SQL if name == "address" else _leaf_sql(name)) + f" AS {name}" for name in schemas.MESSAGE_FIELDS
)

# Requests started no later than 60 seconds after their run's start.
IN_TIME_REQUESTS_SQL = """
SELECT r.* FROM ({inner}) r JOIN producer_runs p ON r.run_id = p.run_id
WHERE p.started_at IS NOT NULL AND r.requested_at <= p.started_at + INTERVAL 60 SECOND
"""


def table_path(tables_dir: str, name: str) -> str:
    """Path of one landed table in `tables_dir`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Path of one landed table for a file stream, which takes a single file only where a pattern names it."""
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """One landed table read as a file stream; its files may lie in sub-folders."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(stream_path(tables_dir, name))


def landed_topic(spark: SparkSession, tables_dir: str, topic: str | None = schemas.USERS_TOPIC) -> DataFrame:
    """The landed messages of `topic` (of every topic when None), all rows, copies included."""
    if topic is None:
        return spark.read.schema(schemas.TOPIC_SCHEMA).parquet(table_path(tables_dir, "user_messages"))
    return read_topic(spark, table_path(tables_dir, "user_messages"), topic)


def landed_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed users topic as a stream from the earliest offset."""
    path = stream_path(tables_dir, "user_messages")
    return stream_topic(spark, path, schemas.USERS_TOPIC, max_files_per_trigger=FILES_PER_BATCH)


def new_users_table(spark: SparkSession, label: str) -> KeyedTable:
    """An empty keyed user table in its own namespace and folder."""
    return ensure_table(spark, new_run_dir(spark, label), database=unique_name(schemas.USERS_NAMESPACE))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "api_responses")


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response with its check result; copies are removed after projection."""
    return prod.check_responses(_responses(spark, tables_dir))


# Topic reads and message transforms.


# Each distinct message of the users topic.
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM user_messages WHERE topic = 'users_created'
"""


def read_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message of the users topic, all seven source columns as stored."""
    return cons.distinct_messages(landed_topic(spark, tables_dir))


def decode_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message row's value as UTF-8 text, nothing else."""
    return cons.decode_value(landed_topic(spark, tables_dir, topic=None))


def parse_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message parsed into the 12 string fields, never rejected."""
    keep = ("partition", "offset")
    messages = cons.distinct_messages(landed_topic(spark, tables_dir))
    return cons.expand_record(cons.parse_json(cons.decode_value(messages, keep), keep=keep), keep)


def expand_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12 parsed fields of every message row as top-level columns, in parse order."""
    return cons.expand_record(cons.parse_json(cons.decode_value(landed_topic(spark, tables_dir, topic=None))))


# Version-5 UUID (URL namespace) of "users_created:{partition}:{offset}" per distinct message.
STABLE_MESSAGE_IDS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset" FROM user_messages WHERE topic = 'users_created'),
h AS (
  SELECT "partition", "offset",
         sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode('users_created:' || "partition" || ':' || "offset")) AS d
  FROM m
)
SELECT "partition", "offset",
       substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
       || substr('89ab89ab89ab89ab', strpos('0123456789abcdef', substr(d, 17, 1)), 1) || substr(d, 18, 3)
       || '-' || substr(d, 21, 12) AS id
FROM h
"""


def assign_id_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message's position and its replay-proof id."""
    messages = cons.distinct_messages(landed_topic(spark, tables_dir))
    return messages.select(
        "partition", "offset", stable_message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("id")
    )


def assign_id_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message row's position with a fresh random id."""
    rows = cons.assign_id_random(landed_topic(spark, tables_dir, topic=None).select("partition", "offset"))
    return rows.select("partition", "offset", "id")


# Row writes in the table's column order.
WRITES_IN_TABLE_ORDER_SQL = f"SELECT {STORED_COLUMNS_SQL} FROM user_writes"


def conform_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row write lined up with the table's columns by name, in table order."""
    return cons.conform_to_table(load(spark, tables_dir, "user_writes"))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored record's 11 fields as a UTF-8 JSON message value, nulls written."""
    users = load(spark, tables_dir, "created_users")
    return users.select("id", encode_record([F.col(c) for c in schemas.MESSAGE_FIELDS]).alias("value"))


# Encoding then parsing gives back every stored record exactly.
STORED_RECORDS_SQL = f"SELECT {STORED_COLUMNS_SQL} FROM created_users"


def encode_parse_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records encoded as the producer does and parsed back as the consumer does."""
    users = load(spark, tables_dir, "created_users")
    value = encode_record([F.col(c) for c in schemas.MESSAGE_FIELDS]).cast("string")
    parsed = users.select("id", parse_record(value, schemas.PARSED_SCHEMA).alias("data"))
    rows = parsed.select("id", *[F.col("data")[c].alias(c) for c in schemas.MESSAGE_FIELDS])
    return cons.conform_to_table(rows)


def publish_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored record published as one keyless message; the messages as stored."""
    users = load(spark, tables_dir, "created_users")
    topic = new_run_dir(spark, "publish") + f"/topics/{schemas.USERS_TOPIC}"
    published = publish(encode_messages(users), topic, batch=uuid.uuid4().hex)
    return published.select("key", "value", "topic", "partition", "offset", "timestamp")


# Topic reports.


# Message positions stored on more than one row.
REPLAYED_POSITIONS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM user_messages
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


def replayed_topic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message positions stored on more than one row."""
    return reports.replayed_topic_rows(landed_topic(spark, tables_dir, topic=None))


# Value bytes carried by two or more distinct messages.
REPEATED_PAYLOADS_SQL = """
WITH m AS (
  SELECT DISTINCT "partition", "offset", value FROM user_messages
  WHERE topic = 'users_created' AND value IS NOT NULL
)
SELECT value, count(*) AS messages, CAST(count(DISTINCT "partition") AS INTEGER) AS partitions
FROM m GROUP BY value HAVING count(*) > 1
"""


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published at more than one offset."""
    return reports.repeated_payloads(landed_topic(spark, tables_dir))


def unparsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the consumer would store as all-null rows."""
    return reports.unparsed_messages(landed_topic(spark, tables_dir))


# Offset range and gaps per partition.
PARTITION_OFFSETS_SQL = """
SELECT "partition", min("offset") AS earliest_offset, max("offset") AS latest_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM user_messages WHERE topic = 'users_created' GROUP BY "partition"
"""


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range and missing offsets per topic partition."""
    return reports.topic_partition_offsets(landed_topic(spark, tables_dir))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct usernames landed in the topic."""
    return reports.approx_distinct_users(landed_topic(spark, tables_dir))


# The keyed table.


# Rows of the stored table.
STORED_ROW_COUNT_SQL = "SELECT count(*) AS count FROM created_users"


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records stored in the keyed user table as landed."""
    return count_table_rows(load(spark, tables_dir, "created_users"))


def describe_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the keyed user table, in order, with their types."""
    table = new_users_table(spark, "describe")
    table.load_existing(load(spark, tables_dir, "created_users"))
    return table.describe()


def ensure_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after ensuring it twice over existing rows: the rows are unchanged."""
    location = new_run_dir(spark, "ensure")
    database = unique_name(schemas.USERS_NAMESPACE)
    table = ensure_table(spark, location, database=database)
    table.load_existing(load(spark, tables_dir, "created_users"))
    table = ensure_table(spark, location, database=database)
    return table.read()


# Newest write per non-null id, whole row.
NEWEST_WRITE_PER_ID_SQL = """
SELECT id, version, written_at, first_name, last_name, gender, address, postcode, dob, email, username,
       registered_date, phone, picture
FROM user_writes WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
"""

# Stored rows overwritten by the newest write per id; stored rows are older than any write.
UPSERTED_USERS_SQL = f"""
WITH w AS (
  SELECT id, -9223372036854775808 AS version, {STORED_COLUMNS_SQL.split(", ", 1)[1]} FROM created_users
  UNION ALL
  SELECT id, version, {STORED_COLUMNS_SQL.split(", ", 1)[1]} FROM user_writes WHERE id IS NOT NULL
)
SELECT {STORED_COLUMNS_SQL} FROM w QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
"""


def upsert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row writes appended with their versions and read back as one row per key."""
    table = ensure_table(
        spark,
        new_run_dir(spark, "upsert-rows"),
        database=unique_name(schemas.USERS_NAMESPACE),
        name="user_writes",
        schema=schemas.WRITE_SCHEMA,
    )
    table.write(load(spark, tables_dir, "user_writes"), "writes", version="version")
    return table.read()


def upsert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed user table after applying every versioned row write to the stored rows."""
    table = new_users_table(spark, "upsert")
    table.load_existing(load(spark, tables_dir, "created_users"))
    table.write(load(spark, tables_dir, "user_writes"), "writes", version="version")
    return table.read()


def upsert_users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed user table after streaming every versioned row write into it."""
    run = new_run_dir(spark, "upsert-stream")
    table = ensure_table(spark, run, database=unique_name(schemas.USERS_NAMESPACE))
    table.load_existing(load(spark, tables_dir, "created_users"))
    writes = stream_table(spark, tables_dir, "user_writes", schemas.WRITE_SCHEMA)
    run_table_writer(writes, table, f"{run}/checkpoints/writes", version="version")
    return table.read()


def write_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An empty keyed table after streaming the stored-shape rows into it."""
    run = new_run_dir(spark, "write-stream")
    table = ensure_table(spark, run, database=unique_name(schemas.USERS_NAMESPACE))
    rows = stream_table(spark, tables_dir, "created_users", schemas.TABLE_SCHEMA)
    run_table_writer(rows, table, f"{run}/checkpoints/rows")
    return table.read()


def backfill_users_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after loading the whole topic in one batch, run twice."""
    table = new_users_table(spark, "backfill")
    table.load_existing(load(spark, tables_dir, "created_users"))
    for _ in range(2):
        rows = cons.messages_to_rows(landed_topic(spark, tables_dir))
        table.write(rows, f"backfill-{schemas.USERS_TOPIC}")
    return table.read()


def consume_users(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    topic: str | None = None,
    namespace: str = schemas.USERS_NAMESPACE,
) -> DataFrame:
    """The keyed table after the streaming consumer has loaded the whole topic.

    With `root`, the table in `namespace` and the checkpoint under that folder
    are kept from run to run, and each run adds the messages that are new.
    `topic` is the folder of a published topic to read instead of the landed messages.
    """
    run = root or new_run_dir(spark, "consume")
    table = ensure_table(spark, run, database=namespace if root else unique_name(namespace))
    if topic:
        messages = stream_topic(spark, topic, max_files_per_trigger=FILES_PER_BATCH)
    else:
        messages = landed_topic_stream(spark, tables_dir)
    run_users_consumer(messages, table, f"{run}/checkpoints/consumer")
    return table.read()


def consume_users_random_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer as first built: every message row gets a fresh random id."""
    run = new_run_dir(spark, "consume-random")
    table = ensure_table(spark, run, database=unique_name(schemas.USERS_NAMESPACE))
    run_users_consumer(landed_topic_stream(spark, tables_dir), table, f"{run}/checkpoints/consumer", id_mode="random")
    return table.read()


# Distinct message positions of the users topic: one stored row each.
LANDED_USER_COUNT_SQL = """
SELECT count(*) AS count FROM (SELECT DISTINCT "partition", "offset" FROM user_messages WHERE topic = 'users_created')
"""


def count_landed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users have landed once the consumer has loaded the whole topic."""
    return count_table_rows(consume_users(spark, tables_dir))


# Ids sharing their 11 stored fields with another id; all-null rows left out.
DUPLICATE_PROFILES_SQL = f"""
WITH p AS (
  SELECT id, count(*) OVER (PARTITION BY {", ".join(schemas.MESSAGE_FIELDS)}) AS copies
  FROM created_users
  WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in schemas.MESSAGE_FIELDS)})
)
SELECT id, copies FROM p WHERE copies > 1
"""


def duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ids that hold the same person as another id."""
    return reports.duplicate_profiles(load(spark, tables_dir, "created_users"))


def compact_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upserted user table after folding its write log into one snapshot: contents unchanged."""
    table = new_users_table(spark, "compact")
    table.load_existing(load(spark, tables_dir, "created_users"))
    table.write(load(spark, tables_dir, "user_writes"), "writes", version="version")
    table.compact()
    return table.read()


# The producer.


# Distinct requests made before their run's 60-second stop.
IN_TIME_REQUEST_IDS_SQL = IN_TIME_REQUESTS_SQL.format(
    inner="SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1"
).replace("SELECT r.*", "SELECT r.request_id, r.run_id, r.requested_at")


def bounded_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests made before each run's 60-second stop."""
    responses = load(spark, tables_dir, "api_responses").select("request_id", "run_id", "requested_at")
    kept = prod.bounded_ingest(responses, load(spark, tables_dir, "producer_runs"))
    return prod.distinct_requests(kept.select("request_id", "run_id", "requested_at"))


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First element of each response's results, with the array length."""
    return prod.distinct_requests(prod.unwrap_envelope(_responses(spark, tables_dir)))


# Kept requests with their body as given.
KEPT_REQUESTS_SQL = f"SELECT request_id, run_id, body FROM ({CHECKED_REQUESTS_SQL}) WHERE reason IS NULL"


def skip_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that pass the fetch, parse and field checks, unchanged."""
    kept = prod.skip_bad_records(_checked(spark, tables_dir))
    return prod.distinct_requests(kept.select("request_id", "run_id", "body"))


# Rejected requests with the reason for each.
REJECTED_REQUESTS_SQL = (
    f"SELECT request_id, run_id, http_status, error, reason FROM ({CHECKED_REQUESTS_SQL}) WHERE reason IS NOT NULL"
)


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected responses with their reason, written to a quarantine and read back."""
    path = new_run_dir(spark, "quarantine") + "/quarantine"
    write_batch(prod.distinct_requests(prod.quarantine_bad_records(_checked(spark, tables_dir))), path, "all")
    return read_batches(spark, path).drop("batch")


# The 11 flat fields of every kept profile.
FLAT_PROFILES_SQL = f"SELECT request_id, {FLAT_FIELDS_SQL} FROM ({CHECKED_REQUESTS_SQL}) WHERE reason IS NULL"


def flatten_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 flat fields of every kept profile."""
    return prod.distinct_requests(prod.flatten_user(prod.skip_bad_records(_checked(spark, tables_dir))))


# The address text of every kept profile.
PROFILE_ADDRESSES_SQL = (
    f"SELECT request_id, {_ADDRESS_SQL} AS address FROM ({CHECKED_REQUESTS_SQL}) WHERE reason IS NULL"
)


def format_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's address text of every kept profile."""
    return prod.distinct_requests(prod.address_only(prod.skip_bad_records(_checked(spark, tables_dir))))


# Per run: requests, late, kept and rejects by reason.
RUN_REPORT_SQL = f"""
WITH c AS (
  SELECT c.request_id, c.run_id,
         CASE WHEN p.started_at IS NOT NULL AND c.requested_at > p.started_at + INTERVAL 60 SECOND THEN 'late'
              ELSE coalesce(c.reason, 'kept') END AS category
  FROM ({CHECKED_REQUESTS_SQL}) c JOIN producer_runs p ON c.run_id = p.run_id
)
SELECT p.run_id,
       count(c.request_id) AS requests,
       count(*) FILTER (WHERE category = 'late') AS late,
       count(*) FILTER (WHERE category = 'kept') AS kept,
       count(*) FILTER (WHERE category = 'fetch_error') AS fetch_error,
       count(*) FILTER (WHERE category = 'not_json') AS not_json,
       count(*) FILTER (WHERE category = 'no_results') AS no_results,
       count(*) FILTER (WHERE category = 'missing_field') AS missing_field
FROM producer_runs p LEFT JOIN c ON c.run_id = p.run_id
GROUP BY p.run_id
"""


def producer_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: requests, late, kept and rejects by reason."""
    return reports.producer_run_report(_responses(spark, tables_dir), load(spark, tables_dir, "producer_runs"))


# Kept, in-time requests with their 11 flat fields: what the producer publishes.
PUBLISHED_PROFILES_SQL = (
    f"SELECT request_id, {FLAT_FIELDS_SQL} FROM ("
    + IN_TIME_REQUESTS_SQL.format(inner=CHECKED_REQUESTS_SQL)
    + ") WHERE reason IS NULL"
)


def produce_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily producer over all landed responses: the records it published."""
    outputs = ProducerOutputs.under(new_run_dir(spark, "produce"))
    return produce_batch(
        load(spark, tables_dir, "api_responses"), load(spark, tables_dir, "producer_runs"), outputs, "all"
    )


def produce_users_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The producer run as a stream over the landed responses: the records it published.

    With `root`, the topic, ledger, quarantine and checkpoint under that folder
    are kept from run to run, and each run adds the responses that are new.
    Responses whose producer run has not landed yet wait for it.
    """
    run = root or new_run_dir(spark, "produce-stream")
    outputs = ProducerOutputs.under(run)
    responses = stream_table(spark, tables_dir, "api_responses", schemas.RESPONSE_SCHEMA)
    runs = stream_table(spark, tables_dir, "producer_runs", schemas.RUN_SCHEMA)
    run_stream_producer(responses, runs, outputs, f"{run}/checkpoints/producer")
    ledger = read_batches(spark, outputs.ledger)
    return ledger.where(F.col("reason").isNull()).select("request_id", *schemas.MESSAGE_FIELDS)


def ingest_users_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer over the landed responses, then the consumer over its topic: the keyed table."""
    run = new_run_dir(spark, "ingest")
    outputs = ProducerOutputs.under(run)
    produce_batch(load(spark, tables_dir, "api_responses"), load(spark, tables_dir, "producer_runs"), outputs, "all")
    table = ensure_table(spark, run, database=unique_name(schemas.USERS_NAMESPACE))
    run_users_consumer(stream_topic(spark, outputs.topic), table, f"{run}/checkpoints/consumer")
    return table.read()


#: Fields that later records carry besides the first 11, with their places in the profile.
LATER_FIELDS = {"cell": "$.cell", "nationality": "$.nat"}


def evolve_user_table(spark: SparkSession, tables_dir: str, change_at: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Producer and consumer gain two fields while in service: runs started from `change_at` on publish them too.

    Topic, table and checkpoint stay the same, and so do the rows stored before.
    """
    root = new_run_dir(spark, "evolve")
    outputs, checkpoint = ProducerOutputs.under(root), f"{root}/checkpoints/consumer"
    responses, runs = load(spark, tables_dir, "api_responses"), load(spark, tables_dir, "producer_runs")
    later = F.col("started_at") >= F.lit(change_at).cast("timestamp")
    table = ensure_table(spark, root, database=unique_name(schemas.USERS_NAMESPACE))
    produce_batch(responses, runs.where(~later), outputs, "before")
    run_users_consumer(stream_topic(spark, outputs.topic), table, checkpoint)
    table = table.add_columns([T.StructField(name, T.StringType()) for name in LATER_FIELDS])
    produce_batch(responses, runs.where(later), outputs, "after", extra=LATER_FIELDS)
    run_topic_consumer(stream_topic(spark, outputs.topic), table, checkpoint)
    return table.read()


def ingest_live_runs(spark: SparkSession, tables_dir: str, root: str | None = None, namespace: str | None = None) -> DataFrame:
    """Producer and consumer as streams over landed responses and runs: each stored user with its request, run and message.

    With `root` and `namespace`, topic, table and checkpoints are kept from call
    to call. Runs and responses may land in any order and in any number of calls.
    """
    run = root or new_run_dir(spark, "live")
    produce_users_stream(spark, tables_dir, run)
    topic = ProducerOutputs.under(run).topic
    table = ensure_table(spark, run, database=namespace or unique_name(schemas.USERS_NAMESPACE))
    run_users_consumer(stream_topic(spark, topic), table, f"{run}/checkpoints/consumer")
    sent = spark.read.schema("request_id bigint, run_id string, topic string, partition int, offset bigint").parquet(topic)
    sent = sent.select("request_id", "run_id", "partition", "offset", stable_message_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("id"))
    return sent.join(table.read(), "id").select("request_id", "run_id", "partition", "offset", *schemas.TABLE_COLUMNS)
