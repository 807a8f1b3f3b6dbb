"""Look up stale characters and store what comes back in the caches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.time import ts_lit
from rollcall.operators import profiles
from rollcall.plans import jobs, reports
from rollcall.session import checkpointed, new_run_dir
from rollcall.sources import lookup_service, state_store
from rollcall.sources.tables import Tables

SHARD_SPAN = 1 << 40  # more than the batches of one shard


def profile_lookup_job(spark: SparkSession, root: str, fetch: lookup_service.Fetch, batches: DataFrame | None = None,
                       at: str = reports.MONTH_END, out: str | None = None) -> DataFrame:
    """Ask ``fetch`` for every stale character, one call per batch of forty, and update the three caches.

    ``batches`` defaults to the stale ids at ``at``, which is also the time that
    the memberships get. Answers are stored as they came, decoded like landed
    responses and applied to the caches that all landed responses lead to; issues
    go to ``profile_issues``. A connection reset drops its batch, a record in error
    voids it; both leave the caches as they were.

    Returns one row per id: ``(shard, batch_no, pos, character_id, outcome,
    outfit_id)`` with outcome reset, void, missing (not in the answer) or stored.
    """
    out = out or new_run_dir(spark, "profile_lookup_job")
    if batches is None:
        batches = reports.lookup_batches(spark, root, at)
    batches = checkpointed(batches)
    state_store.write_table(lookup_service.answers(batches, fetch), out, "answers")
    number = F.col("shard") * F.lit(SHARD_SPAN) + F.col("batch_no")
    answers = spark.read.parquet(f"{out}/answers").withColumn("response_seq", number)
    responses = answers.where(~F.col("reset")).select(
        "response_seq", ts_lit(at).alias("fetched_at"), "request_ids", F.coalesce("body", F.lit("")).alias("body"))
    before = jobs.refresh_caches(spark, root, f"{out}/before")
    jobs.apply_responses(responses, before, out)
    voided = spark.read.parquet(f"{out}/profile_issues").where("issue = 'error'").select("response_seq").distinct()
    found = spark.read.parquet(f"{out}/profiles").groupBy("response_seq", "character_id").agg(
        F.max_by("outfit_id", "pos").alias("outfit_id"))
    outcome = (F.when(F.col("reset"), F.lit("reset")).when(F.col("void"), F.lit("void"))
               .when(F.col("outfit_id").isNull(), F.lit("missing")).otherwise(F.lit("stored")))
    return (batches.join(answers.select("shard", "batch_no", "response_seq", "reset"), ["shard", "batch_no"])
            .join(voided.withColumn("void", F.lit(True)), "response_seq", "left")
            .join(found, ["response_seq", "character_id"], "left")
            .select("shard", "batch_no", "pos", "character_id", outcome.alias("outcome"), "outfit_id"))
