"""Producer transforms: from landed HTTP responses to flat user records.

Each function is ``DataFrame -> DataFrame`` built from Spark built-ins, so it
runs the same on a batch table and on a streaming micro-batch. The checks use
Variant paths, which tell a missing key (rejected) from a JSON null leaf (kept).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from profileflow import schemas
from profileflow.functions.address import format_address
from profileflow.functions.json_codec import strict_document

# Seconds a producer run keeps issuing requests after it starts.
RUN_SECONDS = 60


def distinct_requests(responses: DataFrame) -> DataFrame:
    """One row per request_id; landed copies of a request are exact, so any one will do."""
    return responses.dropDuplicates(["request_id"])


def bounded_ingest(responses: DataFrame, runs: DataFrame, seconds: int = RUN_SECONDS) -> DataFrame:
    """Requests each run made no later than `seconds` after it started.

    A request started exactly at the deadline is inside (the request in flight
    finishes). Requests of unknown runs, or of runs that never started, are left
    out. All response columns are kept. The run table has one row per run (one
    a day), so the planner broadcasts it when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise;
    AQE splits a run that holds a large share of the requests.
    """
    started = runs.select("run_id", "started_at").where(F.col("started_at").isNotNull())
    joined = responses.join(started, "run_id", "inner")
    deadline = F.col("started_at") + F.make_dt_interval(secs=F.lit(seconds))
    return joined.where(F.col("requested_at") <= deadline).drop("started_at")


def late_flag(seconds: int = RUN_SECONDS) -> Column:
    """True for a request started more than `seconds` after its run's start."""
    return F.col("requested_at") > F.col("started_at") + F.make_dt_interval(secs=F.lit(seconds))


def _first_result(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.results[0]", "variant")


def check_responses(responses: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Add `doc`, `user` and `reject_reason` to each response.

    `doc` is the body as a Variant when it is exactly one JSON value, `user` the
    first element of its `results` array. `reject_reason` is the first failing
    check, or null for a kept response:

    * ``fetch_error``: the transport reported an error;
    * ``not_json``: the body is null or not one valid JSON value;
    * ``no_results``: the top level is not an object, or `results` is absent,
      not an array or empty;
    * ``missing_field``: the first element lacks one of the 15 profile paths, or
      one of their parents is null or not an object. A JSON-null leaf passes.

    The HTTP status never decides.

    The result ends in an observation of how many responses each check
    rejected: `observation` when given (read it with ``observation.get`` after
    an action), else one named ``producer_checks_<id>`` reported to query
    listeners and to a stream's progress.
    It also stops the optimizer from copying the parse into the filters that
    usually follow, so each body is parsed exactly once.
    """
    doc = strict_document(F.col("body"))
    with_doc = responses.withColumn("doc", doc).withColumn("user", _first_result(F.col("doc")))
    user = F.col("user")
    all_paths = F.lit(True)
    for path in schemas.REQUIRED_PATHS:
        all_paths = all_paths & F.try_variant_get(user, path, "variant").isNotNull()
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("fetch_error"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(user.isNull(), F.lit("no_results"))
        .when(~all_paths, F.lit("missing_field"))
    )
    checked = with_doc.withColumn("reject_reason", reason)
    counts = [F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("kept")]
    counts += [F.count(F.when(F.col("reject_reason") == r, 1)).alias(r) for r in schemas.REJECT_REASONS]
    return checked.observe(observation or f"producer_checks_{uuid.uuid4().hex[:12]}", *counts)


def skip_bad_records(checked: DataFrame) -> DataFrame:
    """Kept responses of :func:`check_responses`, unchanged for flattening."""
    return checked.where(F.col("reject_reason").isNull())


def quarantine_bad_records(checked: DataFrame) -> DataFrame:
    """Rejected responses of :func:`check_responses` with the reason for each."""
    return checked.where(F.col("reject_reason").isNotNull()).select(
        "request_id", "run_id", "http_status", "error", F.col("reject_reason").alias("reason")
    )


def unwrap_envelope(responses: DataFrame) -> DataFrame:
    """The first element of `results` as JSON text, with the array's length.

    Only responses without a fetch error whose body is one JSON object with a
    non-empty `results` array give a row; later elements are dropped, never
    exploded.
    """
    doc = strict_document(F.col("body"))
    results = F.try_variant_get(doc, "$.results", "array<variant>")
    parsed = (
        responses.where(F.col("error").isNull())
        .select("request_id", results.alias("results"))
        .observe(f"unwrapped_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("responses"))
    )
    return (
        parsed.where(F.size("results") > 0)
        .select(
            "request_id",
            F.to_json(F.element_at("results", 1)).alias("user"),
            F.size("results").alias("n_results"),
        )
    )


def leaf_text(user: Column, path: str) -> Column:
    """A profile leaf as text: strings as sent, numbers as their JSON text, JSON null as null."""
    return F.try_variant_get(user, path, "string")


def profile_fields(user: Column) -> list[Column]:
    """The 11 flat fields of a profile Variant, in message order, not yet named."""
    address = format_address(*(leaf_text(user, p) for p in schemas.ADDRESS_LEAVES))
    return [
        address if name == "address" else leaf_text(user, schemas.PROFILE_LEAVES[name])
        for name in schemas.MESSAGE_FIELDS
    ]


def flatten_user(kept: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Select and rename the 15 nested leaves of each kept profile into 11 flat fields."""
    fields = profile_fields(F.col("user"))
    return kept.select(*keep, *[c.alias(n) for c, n in zip(fields, schemas.MESSAGE_FIELDS)])


def address_only(kept: DataFrame) -> DataFrame:
    """request_id and the producer's address text of each kept profile."""
    user = F.col("user")
    address = format_address(*(leaf_text(user, p) for p in schemas.ADDRESS_LEAVES))
    return kept.select("request_id", address.alias("address"))
