"""Polling under a rate limit that all runs and workers share, with one retry for each failed request.

Time is cut into slots of equal length, and every request owns one: first attempts the slots' starts, retries their
middles, so each gets half of the quota. The retry of a request follows it by a fixed number of slots, which keeps
retries as unique as first attempts. So workers need not talk to each other: the slots are known before a request is
sent, and no stretch of time can hold more requests than the quota.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.operators.replies import classify_replies
from meteoflow.plans.load import land_raw_responses
from meteoflow.plans.polls import answered, arrival_number, every_run
from meteoflow.session import checkpoint_root


def schedule(requests: DataFrame, quota: int = 10, seconds: int = 60, retry_after: int = 60) -> DataFrame:
    """Add `sent_at` and `retry_at` to requests (run_at, target_id, ...): any `seconds` hold at most `quota` of these times.

    Runs queue in order of time, and the requests of a run by target. A request is sent once its run has begun and
    all earlier ones are out; its retry comes at least `retry_after` seconds later.
    """
    # Half of the quota, rounded down, goes to each kind; slots are whole microseconds, rounded up.
    slot = 2 * math.ceil(seconds * 1_000_000 / (quota // 2) / 2)
    shift = math.ceil((retry_after * 1_000_000 - slot // 2) / slot)
    # One row for each run, few enough to be put in order by one task.
    ordered = Window.orderBy("run_at")
    runs = requests.groupBy("run_at").agg(F.count("*").alias("_n"))
    runs = runs.withColumn("_before", F.sum("_n").over(ordered) - F.col("_n"))
    begins = F.ceil(F.unix_micros("run_at") / F.lit(slot).cast("decimal(20,0)")).cast("long")
    runs = runs.withColumn("_first", F.col("_before") + F.max(begins - F.col("_before")).over(ordered))
    place = F.row_number().over(Window.partitionBy("run_at").orderBy("target_id")) - 1
    placed = requests.withColumn("_place", place).join(runs.select("run_at", "_first"), "run_at")
    sent = (F.col("_first") + F.col("_place")) * slot
    return placed.select(
        *[F.col(name) for name in requests.columns],
        F.timestamp_micros(sent).alias("sent_at"), F.timestamp_micros(sent + shift * slot + slot // 2).alias("retry_at"),
    )


def poll_within_quota(targets: DataFrame, recorded: DataFrame, raw_root: str, quarantine_root: str, quota: int = 10) -> DataFrame:
    """Request all active targets in every run of `recorded` within the quota; one row per request sent.

    Recorded replies answer: a first attempt gets the reply of its run and text, a retry that of the next run, each
    the one with the lowest reply_id. Without one the request fails like one that gets no answer. Replies of first
    attempts that can't become an observation are followed by a retry. Accepted replies land in the raw zone at
    `raw_root`; requests whose retry fails too go to the quarantine with the retry's reason.
    """
    checkpoint_root(targets.sparkSession)
    columns = ["run_at", "target_id", "attempt", "sent_at", "status", "reason"]
    requests = schedule(every_run(targets, recorded), quota)
    first = answered(requests, recorded).withColumn("attempt", F.lit(1))
    first = classify_replies(first).drop("_v").checkpoint()
    # What a run's retries get is what the next run recorded.
    runs = recorded.select("run_at").distinct().withColumn("previous", F.lag("run_at").over(Window.orderBy("run_at")))
    later = recorded.join(runs, "run_at").withColumn("run_at", F.col("previous")).select(*recorded.columns)
    failed = first.where(F.col("reason").isNotNull()).select(
        "run_at", "target_id", "target_number", "q", F.col("retry_at").alias("sent_at"), "retry_at"
    )
    second = classify_replies(answered(failed, later).withColumn("attempt", F.lit(2))).drop("_v").checkpoint()
    last = first.where(F.col("reason").isNull()).unionByName(second)
    number = arrival_number(F.col("run_at"), F.col("target_number")).alias("seq")
    sent = F.col("sent_at").alias("requested_at")
    land_raw_responses(last.select(number, "target_id", "q", sent, "status", "body", "error", "reason"), raw_root, quarantine_root)
    return first.select(columns).unionByName(second.select(columns))
