"""Sending ungated prompts to a chat endpoint, once each.

Without an endpoint the reply is the rule-based fallback, computed by column
expressions with no Python worker.  With an endpoint:

- the gate runs first, and blocked prompts never reach the client;
- requests are sent from ``mapInPandas`` tasks, so many partitions call the
  endpoint side by side and the number of partitions bounds concurrency;
- every reply is appended to a reply log in the shared folder before any
  result uses it, and prompts already in the log are not sent again, so a
  stopped or restarted job resumes without repeating answered requests;
- the request id is passed to the client as an idempotency key, so an
  endpoint that honours it also absorbs a retried task.
"""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casement.explain.replies import SYSTEM_PROMPT, fallback_reply, pii_flags
from casement.session import shared_dir

ReplyFn = Callable[[str, str, str, float, int], tuple[int | None, str | None]]


class ChatEndpoint:
    """A chat-completions style HTTP endpoint.  The key is read from the
    environment of the executor that sends the request."""

    def __init__(self, url: str, model: str, key_env: str = "CHAT_API_KEY", timeout_s: float = 15.0):
        self.url, self.model, self.key_env, self.timeout_s = url, model, key_env, timeout_s

    def __call__(self, request_id: str, system: str, user: str, temperature: float, max_tokens: int):
        key = os.environ.get(self.key_env)
        if not key:
            return None, None
        payload = {
            "model": self.model,
            "messages": [{"role": "system", "content": system}, {"role": "user", "content": user}],
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        req = urllib.request.Request(
            self.url, data=json.dumps(payload).encode(), method="POST",
            headers={"Authorization": f"Bearer {key}", "Content-Type": "application/json", "Idempotency-Key": request_id},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                body = json.loads(resp.read().decode("utf-8"))
                return resp.status, body["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as err:
            return err.code, None
        except Exception:
            return None, None


def _sender(client: ReplyFn, temperature: float, max_tokens: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        # an earlier attempt may have sent any of these already
        again = task is not None and task.attemptNumber() > 0
        for batch in batches:
            statuses, texts = [], []
            for rid, system, user in zip(batch["request_id"], batch["system_prompt"], batch["user_prompt"]):
                status, text = (None, None) if again else client(str(rid), system, user, temperature, max_tokens)
                statuses.append(status)
                texts.append(text)
            yield pd.DataFrame({
                "request_id": batch["request_id"],
                "http_status": pd.array(statuses, dtype="Int32"),
                "reply": pd.array(texts, dtype="string"),
            })

    return send


def complete(
    prompts: DataFrame,
    client: ReplyFn | None = None,
    reply_log: str | None = None,
    temperature: float = 0.0,
    max_tokens: int = 512,
    slice_rows: int = 10_000,
) -> DataFrame:
    """(request_id, blocked, response, response_source) for prompts with
    request_id, user_prompt and optionally system_prompt.

    Requests go out in slices of about ``slice_rows``, and each slice's replies are
    stored before the next.  No request is sent twice at one temperature: one that
    a crash or a failed task left without a reply takes the fallback."""
    if "system_prompt" not in prompts.columns:
        prompts = prompts.withColumn("system_prompt", F.lit(SYSTEM_PROMPT))
    _, _, blocked = pii_flags(F.col("user_prompt"))
    gated = prompts.select("request_id", "system_prompt", "user_prompt", blocked.alias("blocked"))
    if client is None:
        return gated.select(
            "request_id", "blocked",
            F.when(F.col("blocked"), F.lit(None).cast("string")).otherwise(fallback_reply(F.col("user_prompt"))).alias("response"),
            F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.lit("fallback")).alias("response_source"),
        )
    if reply_log is None:
        raise ValueError("a reply log folder is needed when an endpoint is used")
    spark = prompts.sparkSession
    shared_dir(spark)
    # Pin the gated prompts in the shared checkpoint folder: what is sent is
    # exactly what was gated, and filters on the gate are not pushed back
    # into the scoring projections that produced the prompts.
    gated = gated.checkpoint(eager=True)
    schema = "request_id long, http_status int, reply string"
    # one log per temperature; a request is announced before it is sent, and
    # one that was announced is never sent again, whether or not it has a reply
    announced, replies = (f"{reply_log.rstrip('/')}/temperature={temperature}/{x}" for x in ("announced", "replies"))
    spark.createDataFrame([], "request_id long").write.mode("append").parquet(announced)
    spark.createDataFrame([], schema).write.mode("append").parquet(replies)
    before = spark.read.schema("request_id long").parquet(announced)
    open_rows = gated.where(~F.col("blocked")).dropDuplicates(["request_id"]).join(before, "request_id", "left_anti")
    open_rows = open_rows.select("request_id", "system_prompt", "user_prompt").checkpoint(eager=True)
    slices = -(-open_rows.count() // slice_rows)
    for k in range(slices):
        part = open_rows.where(F.pmod(F.xxhash64("request_id"), F.lit(slices)) == k)
        part.select("request_id").write.mode("append").parquet(announced)
        part.mapInPandas(_sender(client, temperature, max_tokens), schema).write.mode("append").parquet(replies)
    log = spark.read.schema(schema).parquet(replies).dropDuplicates(["request_id"])
    joined = gated.join(log, "request_id", "left")
    ok = F.col("http_status") == 200
    return joined.select(
        "request_id", "blocked",
        F.when(F.col("blocked"), F.lit(None).cast("string"))
        .when(ok & F.col("reply").isNotNull(), F.col("reply"))
        .otherwise(fallback_reply(F.col("user_prompt"))).alias("response"),
        F.when(F.col("blocked"), F.lit("blocked")).when(ok & F.col("reply").isNotNull(), F.lit("endpoint"))
        .otherwise(F.lit("fallback")).alias("response_source"),
    )
