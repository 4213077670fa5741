"""Queries and jobs over the log of API fetch attempts (``api_responses``).

Bronze landing, Silver and Gold per fetch round are one set of Spark jobs:
every join, rank and aggregate carries ``batch_id`` as part of its key, so
rounds never mix and all rounds are processed in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import iso_utc_text
from tidemark.operators import medallion as m
from tidemark.session import work_dir
from tidemark.sources import api
from tidemark.sources.json_text import record_leaves
from tidemark.sources.sinks import read_written, replace_keys, write_parquet
from tidemark.sources.tables import API_RESPONSES, read_table

ROUND = "batch_id"
LANDED_SCHEMA = f"{ROUND} bigint, entity string, rows_written bigint"


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of API fetch attempts."""
    return read_table(spark, data_dir, API_RESPONSES)


def json_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User records of every succeeded users request, with nested address and company, by position."""
    return api.entity_records(responses(spark, data_dir), "users")


def json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records of every succeeded posts request, by position in the payload."""
    return api.entity_records(responses(spark, data_dir), "posts")


def json_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment records of every succeeded comments request, by position in the payload."""
    return api.entity_records(responses(spark, data_dir), "comments")


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every succeeded payload, any entity: its fields as a text map.

    The untyped landing form: field names and values are kept whatever the
    entity's schema, nested objects as their JSON text.
    """
    return api.payload_records(api.succeeded_payloads(responses(spark, data_dir))).drop("record")


def fetch_retry_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: attempts used, lowest succeeding attempt, implied back-off waits, last status."""
    return api.request_outcomes(responses(spark, data_dir))


def fetch_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retry policy replayed round by round: requests taken, succeeded and failed per round."""
    return api.retry_rounds(responses(spark, data_dir))


def ingestion_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per succeeded request: its record count and the single UTC stamp its records get."""
    return api.ingestion_stamps(responses(spark, data_dir))


def response_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts per entity, attempt number and outcome, to watch the API's reliability."""
    return api.status_counts(responses(spark, data_dir))


def payload_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and field: presence, JSON nulls and wrongly typed nested objects in the records."""
    return api.field_audit(responses(spark, data_dir))


def complete_round_payloads(log: DataFrame) -> DataFrame:
    """Succeeding payloads of rounds whose three requests all succeeded, with the entity stamp."""
    payloads = api.succeeded_payloads(log).where(F.col(ROUND).isNotNull())
    # A window, not a join with the complete rounds, which would parse every payload again.
    entities = F.size(F.collect_set("entity").over(Window.partitionBy(ROUND)))
    complete = payloads.withColumn("_entities", entities).where(F.col("_entities") == len(api.ENTITIES)).drop("_entities")
    return complete.withColumn("ingested_at", iso_utc_text(F.col("requested_at")))


def bronze_tables(payloads: DataFrame) -> dict[str, DataFrame]:
    """Typed Bronze rows per entity, with unknown fields in ``extra_fields``.

    ``record`` keeps the record's text exactly as delivered, so that what the typed columns can't hold isn't lost: a
    company that is plain text, say, a new field of an address, or the trailing zero of 1.50.
    """
    out = {}
    for entity in api.ENTITIES:
        records = api.payload_records(payloads.where(F.col("entity") == entity), keep=(ROUND, "ingested_at"), as_delivered=True)
        typed = api.typed_records(records, entity, keep=(ROUND, "ingested_at", "position", "fields", "record"))
        out[entity] = typed.withColumn("extra_fields", api.extra_fields(entity)).drop("fields")
    return out


def land_bronze(log: DataFrame, bronze_dir: str) -> dict[str, str]:
    """Land every complete round as Bronze ``users``, ``posts`` and ``comments``.

    A round is landed only when all three of its requests succeeded, and
    rerunning replaces only the rounds present. ``landed_rounds`` records the number of elements of each payload.
    Returns the table paths.
    """
    payloads = complete_round_payloads(log).persist()
    try:
        paths = {}
        for entity, table in bronze_tables(payloads).items():
            paths[entity] = os.path.join(bronze_dir, entity)
            replace_keys(table, paths[entity], ROUND)
        elements = F.coalesce(F.json_array_length("payload"), F.lit(0)).cast("bigint").alias("rows_written")
        landed = payloads.select(ROUND, "entity", elements)
        replace_keys(landed, os.path.join(bronze_dir, "landed_rounds"), ROUND)
        return paths
    finally:
        payloads.unpersist()


def read_bronze(spark: SparkSession, paths: dict[str, str], entity: str) -> DataFrame:
    """One landed Bronze table, without rows if no round has landed yet."""
    empty = spark.createDataFrame([], f"{ROUND} bigint, entity string, payload string, ingested_at string")
    return read_written(spark, paths[entity], bronze_tables(empty)[entity].schema)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each complete fetch round as Bronze; one row per round and entity with rows written."""
    out = os.path.join(work_dir(spark, "bronze_ingest"), "bronze")
    land_bronze(responses(spark, data_dir), out)
    return read_written(spark, os.path.join(out, "landed_rounds"), LANDED_SCHEMA)


def delivered_values(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Every value that the landed Bronze tables hold, by record and JSON Pointer, as it was delivered.

    A record's own ``ingested_at`` is left out, since Bronze stamps its own.
    """
    keys = [ROUND, "entity", "position"]
    tables = [read_bronze(spark, paths, entity).withColumn("entity", F.lit(entity)).select(*keys, "record") for entity in api.ENTITIES]
    return record_leaves(tables[0].unionByName(tables[1]).unionByName(tables[2]), keys, without="ingested_at")


def bronze_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each complete fetch round as Bronze; return every delivered value, read back from there."""
    paths = land_bronze(responses(spark, data_dir), os.path.join(work_dir(spark, "bronze_as_delivered"), "bronze"))
    return delivered_values(spark, paths)


def build_rounds(
    spark: SparkSession, bronze_paths: dict[str, str], silver_path: str, gold_path: str, rounds: Sequence[int] | None = None,
    gates_path: str | None = None,
) -> DataFrame:
    """Silver and Gold per round from landed Bronze; rounds failing a gate publish neither.

    Gates are computed for all rounds in one aggregate; failing rounds are
    removed with an anti join before Silver and Gold are written (replacing
    only these rounds, so earlier outputs of other rounds stay intact). ``rounds`` limits
    the work to those just landed. With ``gates_path``, each round's number of Silver rows with a null that the gate
    forbids is written there. Returns the Gold table.
    """
    chosen = F.lit(True) if rounds is None else F.col(ROUND).isin(list(rounds))
    users, posts, comments = (read_bronze(spark, bronze_paths, e).where(chosen) for e in api.ENTITIES)
    silver = m.silver_projection(m.ranked_posts(users, posts, comments, extra_keys=[ROUND]), extra_keys=[ROUND])
    silver = silver.persist()
    try:
        gates = m.gate_counts(silver, extra_keys=[ROUND])
        failing = gates.where(
            F.greatest(*[F.col(c) for c in m.REQUIRED_COLUMNS], F.col("negative_comment_count")) > 0
        ).select(ROUND)
        if gates_path:
            nulls = F.count_if(F.exists(F.array(*(F.col(c).isNull() for c in m.REQUIRED_COLUMNS)), lambda x: x))
            write_parquet(silver.groupBy(ROUND).agg(nulls.alias("gate_null_rows")), gates_path)
        passed = silver.join(failing, ROUND, "left_anti")
        replace_keys(passed, silver_path, ROUND)
    finally:
        silver.unpersist()
    gold = m.gold_summary(read_written(spark, silver_path, silver.schema).where(chosen), extra_keys=[ROUND])
    replace_keys(gold, gold_path, ROUND)
    return read_written(spark, gold_path, gold.schema)


def medallion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch round: land Bronze, build gated Silver and Gold; return every round's Gold rows."""
    out = work_dir(spark, "medallion_job")
    paths = land_bronze(responses(spark, data_dir), os.path.join(out, "bronze"))
    gold = build_rounds(spark, paths, os.path.join(out, "silver", "enriched_posts"), os.path.join(out, "gold", "user_summary"))
    return gold.select(ROUND, "user_name", "total_posts", "total_comments_received", "avg_body_length")


def fetch_round(spark: SparkSession, base_url: str, batch_id: int, staging_dir: str,
                transport_factory=None, sleep=None) -> DataFrame:
    """Fetch one round (users, posts, comments) from ``base_url`` and stage the responses.

    The three requests run on executors with the retry policy; their outcomes
    are written once to ``staging_dir`` and read back, so landing never calls
    the API again (a lazy plan would refetch on every action or task retry).
    Returns the staged responses in the attempt-log layout used by
    :func:`land_bronze`: one row per request with its last attempt.
    """
    import time

    from tidemark.sources.http import fetch_requests, urllib_transport

    factory = transport_factory or (lambda: urllib_transport)
    requests = spark.createDataFrame(
        [(batch_id, entity, f"{base_url.rstrip('/')}/{entity}") for entity in api.ENTITIES],
        "batch_id bigint, entity string, url string",
    ).repartition(len(api.ENTITIES))
    fetched = fetch_requests(requests, factory, sleep or time.sleep).select(
        F.lit(None).cast("bigint").alias("response_id"), "batch_id", "entity", "url",
        F.col("attempts").alias("attempt"), F.current_timestamp().alias("requested_at"),
        "http_status", "error", "payload",
    )
    path = os.path.join(staging_dir, f"round={batch_id}")
    write_parquet(fetched, path)
    return spark.read.parquet(path)


def run_live_round(spark: SparkSession, base_url: str, batch_id: int, out_dir: str,
                   transport_factory=None, sleep=None) -> dict[str, str]:
    """Fetch a round from the API, land Bronze, and build gated Silver and Gold for it.

    All three fetches finish (and are staged) before any Bronze write; a round
    with a failed request lands nothing and raises an error that names it. Returns the output table paths.
    """
    log = fetch_round(spark, base_url, batch_id, os.path.join(out_dir, "staging"), transport_factory, sleep)
    failed = log.where(F.col("payload").isNull()).select("url", "error").collect()
    if failed:
        raise ConnectionError("; ".join(f"{row.url}: {row.error}" for row in failed))
    paths = land_bronze(log, os.path.join(out_dir, "bronze"))
    silver_path = os.path.join(out_dir, "silver", "enriched_posts")
    gold_path = os.path.join(out_dir, "gold", "user_summary")
    build_rounds(spark, paths, silver_path, gold_path, [batch_id])
    return {**paths, "silver": silver_path, "gold": gold_path}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables registered as views under their names).
# ---------------------------------------------------------------------------

ATTEMPTS_SQL = """
WITH r AS (
  SELECT *, coalesce(http_status BETWEEN 200 AND 299, false)
              AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END AS ok
  FROM api_responses),
q AS (
  SELECT batch_id, entity, count(*)::BIGINT AS attempts, min(attempt) FILTER (WHERE ok) AS success_attempt,
         arg_max_null(http_status, attempt) AS final_status,
         bool_or(attempt = 1 AND NOT ok) AS f1, bool_or(attempt = 2 AND NOT ok) AS f2,
         coalesce(bool_or(attempt = 1 AND ok), false) AS ok1, coalesce(bool_or(attempt = 2 AND ok), false) AS ok2,
         coalesce(bool_or(attempt = 3 AND ok), false) AS ok3
  FROM r GROUP BY batch_id, entity),
s AS (
  SELECT r.batch_id, r.entity, r.requested_at, r.payload FROM r JOIN q
    ON r.batch_id = q.batch_id AND r.entity = q.entity AND r.attempt = q.success_attempt)
"""

FETCH_RETRY_OUTCOME_SQL = ATTEMPTS_SQL + """
SELECT batch_id, entity, attempts, success_attempt::INT AS success_attempt, success_attempt IS NOT NULL AS succeeded,
       (CASE WHEN coalesce(f1, false) AND coalesce(success_attempt > 1, true) THEN 1 ELSE 0 END
        + CASE WHEN coalesce(f2, false) AND coalesce(success_attempt > 2, true) THEN 2 ELSE 0 END)::BIGINT
         AS wait_seconds,
       final_status::INT AS final_status
FROM q"""

FETCH_RETRY_ROUNDS_SQL = ATTEMPTS_SQL + """
SELECT 1::INT AS round, count(*)::BIGINT AS attempted, count_if(ok1)::BIGINT AS succeeded,
       count_if(NOT ok1)::BIGINT AS failed, 0::BIGINT AS wait_before_seconds FROM q
UNION ALL
SELECT 2, count_if(NOT ok1), count_if(NOT ok1 AND ok2), count_if(NOT ok1 AND NOT ok2), 1 FROM q
UNION ALL
SELECT 3, count_if(NOT ok1 AND NOT ok2), count_if(NOT ok1 AND NOT ok2 AND ok3),
       count_if(NOT ok1 AND NOT ok2 AND NOT ok3), 2 FROM q"""

RESPONSE_STATUS_COUNTS_SQL = """
SELECT entity, attempt,
       CASE WHEN http_status BETWEEN 200 AND 299
                 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END THEN 'ok'
            WHEN http_status BETWEEN 200 AND 299 THEN 'bad payload'
            WHEN http_status IS NULL THEN 'no response'
            ELSE 'http ' || CAST(http_status AS VARCHAR) END AS outcome,
       count(*)::BIGINT AS attempts
FROM api_responses GROUP BY ALL"""

INGESTION_STAMP_SQL = ATTEMPTS_SQL + """
SELECT batch_id, entity, json_array_length(payload)::BIGINT AS records,
       strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ingested_at
FROM s"""

JSON_POSTS_SQL = ATTEMPTS_SQL + """
SELECT batch_id, position::BIGINT AS position, CAST(e ->> 'userId' AS BIGINT) AS userId,
       CAST(e ->> 'id' AS BIGINT) AS id, e ->> 'title' AS title, e ->> 'body' AS body
FROM (SELECT batch_id, unnest(range(1, json_array_length(payload)::BIGINT + 1)) AS position,
             unnest(CAST(payload AS JSON[])) AS e
      FROM s WHERE entity = 'posts')"""

JSON_COMMENTS_SQL = ATTEMPTS_SQL + """
SELECT batch_id, position::BIGINT AS position, CAST(e ->> 'postId' AS BIGINT) AS postId,
       CAST(e ->> 'id' AS BIGINT) AS id, e ->> 'name' AS name, e ->> 'email' AS email, e ->> 'body' AS body
FROM (SELECT batch_id, unnest(range(1, json_array_length(payload)::BIGINT + 1)) AS position,
             unnest(CAST(payload AS JSON[])) AS e
      FROM s WHERE entity = 'comments')"""

BRONZE_INGEST_SQL = ATTEMPTS_SQL + """
SELECT s.batch_id, s.entity, json_array_length(s.payload)::BIGINT AS rows_written
FROM s JOIN (SELECT batch_id FROM s GROUP BY batch_id HAVING count(DISTINCT entity) = 3) k USING (batch_id)"""
