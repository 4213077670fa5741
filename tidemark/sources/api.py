"""Recorded API fetch attempts: outcomes, retries, and the records of successful payloads.

A *request* is one ``(batch_id, entity)``; its attempts are log rows. An attempt
succeeds when the status is 2xx and the payload parses as a JSON array; 4xx,
5xx, missing responses and unparsable payloads are failures. A request succeeds
at its lowest succeeding attempt (at most three attempts are allowed, with
waits of 1 s and 2 s before the retries).

Payload elements are parsed once into ``map<string,string>``: every top-level
field becomes text (nested objects as their JSON text), which keeps absent
fields, JSON nulls and wrongly typed nested fields distinguishable, and lets the
typed records be read from the map without re-parsing the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import iso_utc_text
from tidemark.sources.json_text import split_elements

MAX_ATTEMPTS = 3
ENTITIES = ["users", "posts", "comments"]

ADDRESS_SCHEMA = (
    "struct<street:string,suite:string,city:string,zipcode:string,geo:struct<lat:string,lng:string>>"
)
COMPANY_SCHEMA = "struct<name:string,catchPhrase:string,bs:string>"

# Fields each entity's records are expected to carry (Bronze schema, without ingested_at).
EXPECTED_FIELDS = {
    "users": ["id", "name", "username", "email", "address", "phone", "website", "company"],
    "posts": ["userId", "id", "title", "body"],
    "comments": ["postId", "id", "name", "email", "body"],
}
# Fields that must hold a JSON object when present and not null.
OBJECT_FIELDS = ["address", "company"]

_JSON_WS = "[ \\t\\r\\n]*"


def is_json_array(payload: Column) -> Column:
    """True when the payload is one complete JSON array (nothing before or after it)."""
    shaped = payload.rlike(f"^{_JSON_WS}\\[") & payload.rlike(f"\\]{_JSON_WS}\\z")
    return F.coalesce(shaped & elements(payload).isNotNull(), F.lit(False))


def elements(payload: Column) -> Column:
    """The text of each array element; null unless the payload is one array and nothing else.

    A parser stops after the first value and ignores what follows. So the text is parsed inside an object and inside
    an array: text that ends one of them early is an error in the other.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    inside = F.from_json(F.concat(F.lit('{"a":'), payload, F.lit("}")), "a array<string>", {"allowSingleQuotes": "false"})
    return F.when(alone, inside["a"])


def is_2xx(status: Column) -> Column:
    """True for a 2xx status, false for others and for no response."""
    return F.coalesce((status >= 200) & (status <= 299), F.lit(False))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``ok`` (attempt succeeded) and ``outcome`` text for each attempt row."""
    ok = is_2xx(F.col("http_status")) & is_json_array(F.col("payload"))
    outcome = (
        F.when(ok, F.lit("ok"))
        .when(is_2xx(F.col("http_status")), F.lit("bad payload"))
        .when(F.col("http_status").isNull(), F.lit("no response"))
        .otherwise(F.concat(F.lit("http "), F.col("http_status").cast("string")))
    )
    return responses.withColumn("ok", ok).withColumn("outcome", outcome)


def status_counts(responses: DataFrame) -> DataFrame:
    """Attempts per entity, attempt number and outcome."""
    return (
        with_outcome(responses.select("entity", "attempt", "http_status", "payload"))
        .groupBy("entity", "attempt", "outcome")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def _retry_wait(attempt: Column) -> Column:
    """Wait before the retry that follows a failed ``attempt``: 1 s after the first, 2 s after the second."""
    return F.when(attempt < MAX_ATTEMPTS, F.pow(F.lit(2), attempt - 1)).otherwise(F.lit(0)).cast("bigint")


def request_outcomes(responses: DataFrame) -> DataFrame:
    """One row per request: attempts, lowest succeeding attempt, waits implied, last status."""
    rows = with_outcome(responses.select("batch_id", "entity", "attempt", "http_status", "payload"))
    per_request = rows.groupBy("batch_id", "entity").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(F.col("ok"), F.col("attempt"))).alias("success_attempt"),
        F.max_by("http_status", "attempt").alias("final_status"),
        F.collect_set(F.when(~F.col("ok") & (F.col("attempt") < MAX_ATTEMPTS), F.col("attempt"))).alias("_failed"),
    )
    waits = F.aggregate(
        F.filter("_failed", lambda a: F.col("success_attempt").isNull() | (a < F.col("success_attempt"))),
        F.lit(0).cast("bigint"),
        lambda acc, a: acc + _retry_wait(a),
    )
    return per_request.select(
        "batch_id",
        "entity",
        "attempts",
        F.col("success_attempt").cast("int").alias("success_attempt"),
        F.col("success_attempt").isNotNull().alias("succeeded"),
        waits.alias("wait_seconds"),
        F.col("final_status").cast("int").alias("final_status"),
    )


def retry_rounds(responses: DataFrame) -> DataFrame:
    """Replay of the retry policy: per round 1..3, requests taken, succeeded, failed, wait before."""
    rows = with_outcome(responses.select("batch_id", "entity", "attempt", "http_status", "payload"))
    flags = rows.groupBy("batch_id", "entity").agg(
        *[F.max(F.col("ok") & (F.col("attempt") == k)).alias(f"ok{k}") for k in (1, 2, 3)]
    )
    f1, f2, f3 = (F.coalesce(F.col(f"ok{k}"), F.lit(False)) for k in (1, 2, 3))
    totals = flags.agg(
        F.count(F.lit(1)).alias("a1"),
        F.count_if(f1).alias("s1"),
        F.count_if(~f1).alias("a2"),
        F.count_if(~f1 & f2).alias("s2"),
        F.count_if(~f1 & ~f2).alias("a3"),
        F.count_if(~f1 & ~f2 & f3).alias("s3"),
    )
    return totals.selectExpr(
        "stack(3, 1, a1, s1, 0L, 2, a2, s2, 1L, 3, a3, s3, 2L) AS (round, attempted, succeeded, wait_before_seconds)"
    ).select(
        F.col("round").cast("int"),
        F.col("attempted").cast("bigint"),
        F.col("succeeded").cast("bigint"),
        (F.col("attempted") - F.col("succeeded")).cast("bigint").alias("failed"),
        F.col("wait_before_seconds").cast("bigint"),
    )


def succeeded_payloads(responses: DataFrame) -> DataFrame:
    """The succeeding attempt of each succeeded request: ``batch_id, entity, requested_at, payload``.

    Only succeeding attempts are shuffled (to pick the lowest one per request).
    """
    ok = with_outcome(responses.select("batch_id", "entity", "attempt", "requested_at", "http_status", "payload"))
    ok = ok.where("ok")
    first = Window.partitionBy("batch_id", "entity").orderBy("attempt")
    return (
        ok.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .select("batch_id", "entity", "requested_at", "payload")
    )


def ingestion_stamps(responses: DataFrame) -> DataFrame:
    """Per succeeded request: element count and one UTC ISO-8601 stamp (its requested_at)."""
    return succeeded_payloads(responses).select(
        "batch_id",
        "entity",
        F.json_array_length("payload").cast("bigint").alias("records"),
        iso_utc_text(F.col("requested_at")).alias("ingested_at"),
    )


def payload_records(payloads: DataFrame, keep=("batch_id", "entity"), as_delivered: bool = False) -> DataFrame:
    """One row per array element: ``keep`` columns, ``position`` (1-based), ``fields`` map and ``record``, its text.

    With ``as_delivered``, ``record`` is the very text of the payload; otherwise numbers may be written differently.
    """
    # Each element by itself, so that one that isn't an object costs only its own fields.
    texts = split_elements(F.col("payload")) if as_delivered else elements(F.col("payload"))
    # posexplode_outer plus a filter on its output: a plain posexplode would make
    # the optimizer push size(from_json(...)) > 0 down and parse every payload twice.
    exploded = payloads.select(*keep, F.posexplode_outer(texts).alias("_pos", "record"))
    exploded = exploded.withColumn("fields", F.from_json("record", "map<string,string>"))
    return exploded.where(F.col("_pos").isNotNull()).select(
        *keep, (F.col("_pos") + 1).cast("bigint").alias("position"), "fields", "record"
    )


def _text(field: str) -> Column:
    return F.col("fields").getItem(field)


def _long(field: str) -> Column:
    return _text(field).try_cast("bigint")


def is_object(field: str) -> Column:
    """Whether a record's field is a JSON object, and not a string that looks like one; null if it is absent.

    Only a text that starts with a brace is parsed again to tell the two apart.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("record"), f"$.{field}", "variant"))
    return F.when(_text(field).startswith("{"), F.coalesce(kind != "STRING", F.lit(True))).when(
        _text(field).isNotNull(), F.lit(False)
    )


def _object(field: str, schema: str) -> Column:
    return F.when(is_object(field), F.from_json(_text(field), schema))


def typed_records(records: DataFrame, entity: str, keep=("batch_id", "position")) -> DataFrame:
    """Typed Bronze columns of one entity's records; absent or JSON-null fields are null."""
    if entity == "users":
        cols = [
            _long("id").alias("id"),
            _text("name").alias("name"),
            _text("username").alias("username"),
            _text("email").alias("email"),
            _object("address", ADDRESS_SCHEMA).alias("address"),
            _text("phone").alias("phone"),
            _text("website").alias("website"),
            _object("company", COMPANY_SCHEMA).alias("company"),
        ]
    elif entity == "posts":
        cols = [_long("userId").alias("userId"), _long("id").alias("id"), _text("title").alias("title"),
                _text("body").alias("body")]
    elif entity == "comments":
        cols = [_long("postId").alias("postId"), _long("id").alias("id"), _text("name").alias("name"),
                _text("email").alias("email"), _text("body").alias("body")]
    else:
        raise ValueError(f"unknown entity {entity!r}")
    return records.select(*keep, *cols)


def entity_records(responses: DataFrame, entity: str) -> DataFrame:
    """Typed records of every succeeded request of ``entity``, keyed by batch and position."""
    payloads = succeeded_payloads(responses.where(F.col("entity") == entity))
    return typed_records(payload_records(payloads), entity)


def extra_fields(entity: str) -> Column:
    """Fields of a record outside the expected set, kept as text so landing loses nothing."""
    expected = EXPECTED_FIELDS[entity]
    return F.map_filter(F.col("fields"), lambda k, v: ~k.isin(expected))


def field_audit(responses: DataFrame) -> DataFrame:
    """Per entity and field (expected or seen): records, present, JSON nulls, wrong kind, expected."""
    records = payload_records(succeeded_payloads(responses), keep=("entity",))
    per_entity = records.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
    wrong = F.array_compact(F.array(*(F.when(~is_object(field), F.lit(field)) for field in OBJECT_FIELDS)))
    seen = (
        records.select("entity", wrong.alias("wrong"), F.explode("fields").alias("field", "value"))
        .groupBy("entity", "field")
        .agg(
            F.count(F.lit(1)).alias("present"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(F.array_contains("wrong", F.col("field"))).alias("wrong_kind"),
        )
    )
    spark = responses.sparkSession
    expected = spark.createDataFrame(
        [(e, f) for e, fields in EXPECTED_FIELDS.items() for f in fields], "entity string, field string"
    ).withColumn("expected", F.lit(True))
    fields = seen.join(expected, ["entity", "field"], "full_outer")
    return fields.join(per_entity, "entity", "left").select(
        "entity",
        "field",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce("wrong_kind", F.lit(0)).cast("bigint").alias("wrong_kind"),
        F.coalesce("expected", F.lit(False)).alias("expected"),
    )
