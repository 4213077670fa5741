"""Landing fetch rounds into Bronze as soon as the attempt log shows all three requests succeeded.

Attempt rows can arrive in any order. Per round (``batch_id``) a small state
keeps, for each entity, the lowest succeeding attempt seen so far (with its
payload and request time) and which attempts failed. The round is emitted for
landing exactly once: when every entity has a success. A request with three
failed attempts can never succeed, so such a round is marked dead and never
lands. After landing, the payloads are dropped from the state; only the flag
that the round has landed remains, so restarts and late duplicates never land
it twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidemark.functions.time import iso_utc_text
from tidemark.plans.ingest import ROUND, bronze_tables
from tidemark.sources import api
from tidemark.sources.sinks import read_written, write_parquet
from tidemark.streaming.common import start

MAX_ATTEMPTS = 3
ENTITIES = api.ENTITIES

_STATE_FIELDS = ["status"] + [f"{e}_{f}" for e in ENTITIES for f in ("attempt", "at", "payload", "failed")]
STATE_SCHEMA = "status string, " + ", ".join(
    f"{e}_attempt int, {e}_at bigint, {e}_payload string, {e}_failed int" for e in ENTITIES
)
OUTPUT_SCHEMA = "batch_id bigint, entity string, requested_at_micros bigint, payload string"

OPEN, LANDED, DEAD = "open", "landed", "dead"


def _empty_state() -> dict:
    state = {f: None for f in _STATE_FIELDS}
    state["status"] = OPEN
    for e in ENTITIES:
        state[f"{e}_failed"] = 0
    return state


def track_round(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Fold new attempt rows of one round into its state; emit its payloads once complete."""
    current = dict(zip(_STATE_FIELDS, state.get)) if state.exists else _empty_state()
    if current["status"] != OPEN:
        for _ in batches:
            pass
        return
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            e = row.entity
            if e not in ENTITIES:
                continue
            attempt = int(row.attempt)
            if row.ok:
                best = current[f"{e}_attempt"]
                if best is None or pd.isna(best) or attempt < best:
                    current[f"{e}_attempt"] = attempt
                    current[f"{e}_at"] = int(row.requested_at_micros)
                    current[f"{e}_payload"] = row.payload
            elif 1 <= attempt <= MAX_ATTEMPTS:
                current[f"{e}_failed"] = int(current[f"{e}_failed"] or 0) | (1 << (attempt - 1))
    complete = all(current[f"{e}_attempt"] is not None and not pd.isna(current[f"{e}_attempt"]) for e in ENTITIES)
    if complete:
        out = pd.DataFrame(
            [{"batch_id": key[0], "entity": e, "requested_at_micros": current[f"{e}_at"],
              "payload": current[f"{e}_payload"]} for e in ENTITIES]
        )
        landed = _empty_state()
        landed["status"] = LANDED
        state.update(tuple(landed[f] for f in _STATE_FIELDS))
        yield out
        return
    all_failed = (1 << MAX_ATTEMPTS) - 1
    dead = any(
        (current[f"{e}_attempt"] is None or pd.isna(current[f"{e}_attempt"])) and current[f"{e}_failed"] == all_failed
        for e in ENTITIES
    )
    if dead:
        current = _empty_state()
        current["status"] = DEAD
    state.update(tuple(current[f] for f in _STATE_FIELDS))


def completed_rounds(log: DataFrame) -> DataFrame:
    """Stream of ``(batch_id, entity, requested_at_micros, payload)`` for each round, once complete."""
    attempts = api.with_outcome(log).select(
        ROUND, "entity", "attempt", "ok", F.unix_micros("requested_at").alias("requested_at_micros"), "payload"
    )
    return attempts.groupBy(ROUND).applyInPandasWithState(
        track_round, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_bronze_landing(log: DataFrame, bronze_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Land completed rounds as Bronze users/posts/comments and record rows written per round.

    Tables are partitioned by round with dynamic overwrite, so a replayed
    micro-batch rewrites the same rounds instead of appending them again.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        payloads = batch.withColumn("ingested_at", iso_utc_text(F.timestamp_micros("requested_at_micros"))).persist()
        try:
            if payloads.isEmpty():
                return
            for entity, table in bronze_tables(payloads).items():
                write_parquet(table, os.path.join(bronze_dir, entity), partition_by=(ROUND,))
            landed = payloads.select(
                ROUND, "entity", F.coalesce(F.json_array_length("payload"), F.lit(0)).cast("bigint").alias("rows_written")
            )
            write_parquet(landed, os.path.join(bronze_dir, "landed_rounds"), partition_by=(ROUND,))
        finally:
            payloads.unpersist()

    return start(completed_rounds(log), handle, checkpoint, **trigger)


def landed_rounds(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows landed per round and entity by the landing stream."""
    schema = f"{ROUND} bigint, entity string, rows_written bigint"
    return read_written(spark, os.path.join(bronze_dir, "landed_rounds"), schema)
