"""Explanation jobs: gate personal data, render prompts for requested
listings, complete them (endpoint or rule-based fallback), validate replies
and summarise the reply log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casement.explain import replies as R
from casement.explain.complete import ReplyFn, complete
from casement.operators.quantiles import exact_quantiles
from casement.plans.listing_quality import current
from casement.session import stored
from casement.sources.tables import read_listings, read_replies, read_requests

ID = "listing_id"


def pii_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_listings(spark, base_dir)
    email, phone, blocked = R.pii_flags(F.col("remarks"))
    return df.select(ID, "loaded_at", email.alias("has_email"), phone.alias("has_phone"), blocked.alias("blocked"))


def scored_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that have a current listing row, with the row and the
    classifier's pred and prob.  Only the requested listings are scored."""
    from casement.ml.training import predict
    from casement.plans.modelling import value_classifier

    model = value_classifier(spark, base_dir)
    wanted = read_requests(spark, base_dir).select("request_id", ID)
    scored = predict(model, _requested_current(spark, base_dir, wanted))
    return wanted.join(scored, ID)


def _requested_current(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Current rows of the requested listings only: the feed is first cut to
    the requested ids (a semi-join against a size-checked broadcast of the
    ids), so only those listings are reduced to their latest version."""
    from casement.session import broadcast_if_small

    ids = broadcast_if_small(requests.select(ID).distinct())
    return current(read_listings(spark, base_dir).join(ids, ID, "left_semi"))


def _prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    s = scored_requests(spark, base_dir)
    listing_cols = read_listings(spark, base_dir).columns
    feats = R.features_json(s.select(*listing_cols), exclude=(ID, "sale_price"))
    ptxt = R.prob_text(F.col("prob"))
    return s.select(
        "request_id", ID, feats.alias("features"), F.col("pred").cast("int").alias("pred"), "prob",
        ptxt.alias("prob_text"),
    ).withColumn("user_prompt", R.user_prompt(F.col("features"), F.col("pred"), F.col("prob_text"))).withColumn(
        "system_prompt", F.lit(R.SYSTEM_PROMPT)
    )


def build_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _prompts(spark, base_dir).select("request_id", "features", "pred", "prob_text", "user_prompt", "system_prompt")


def fallback_explanation(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _prompts(spark, base_dir)
    fields = R.fallback_fields(F.col("user_prompt"))
    return p.select("request_id", *[fields[k].alias(k) for k in R.REPLY_FIELDS])


def llm_complete(spark: SparkSession, base_dir: str, client: ReplyFn | None = None, reply_log: str | None = None) -> DataFrame:
    return complete(_prompts(spark, base_dir), client, reply_log, temperature=0.0, max_tokens=512)


def _validated(df: DataFrame, body: str) -> DataFrame:
    return R.validate_frame(df, body)


def validate_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _validated(read_replies(spark, base_dir), "body")
    return out.select("reply_id", "request_id", "status", *R.REPLY_FIELDS)


def _used_replies(replies: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the successful reply with the highest attempt (ties: latest
    arrival, then larger reply id), as a min/max over a struct so a request
    with many replies never needs a sort of its rows."""
    ok = replies.where(F.col("http_status") == 200)
    key = F.struct("attempt", "received_at", "reply_id")
    picked = ok.groupBy(*by).agg(F.max_by(F.struct("reply_id", "body"), key).alias("_r"))
    return picked.select(*by, "_r.reply_id", "_r.body")


def temperature_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = read_replies(spark, base_dir)
    used = _used_replies(rep, ["request_id", "temperature"])
    t0 = _validated(used.where(F.col("temperature") == 0.0), "body").select(
        "request_id", F.substring(R.strip_space(F.col("body")), 1, 200).alias("t0_head"), F.col("status").alias("t0_status")
    )
    t7 = used.where(F.col("temperature") == 0.7).select(
        "request_id", F.substring(R.strip_space(F.col("body")), 1, 200).alias("t7_head")
    )
    reqs = rep.select("request_id").distinct()
    out = reqs.join(t0, "request_id", "left").join(t7, "request_id", "left")
    return out.select("request_id", "t0_head", "t7_head", F.coalesce("t0_status", F.lit("missing")).alias("t0_status"))


def reply_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = _validated(read_replies(spark, base_dir), "body")
    ok = F.col("http_status") == 200
    g = rep.groupBy("temperature", "attempt").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.count_if(F.col("http_status").isNotNull() & (F.col("http_status") != 200)).alias("http_errors"),
        F.count_if(ok & (F.col("status") == "pass")).alias("pass"),
        F.count_if(ok & (F.col("status") == "parse_error")).alias("parse_error"),
        F.count_if(ok & (F.col("status") == "schema_error")).alias("schema_error"),
        F.count_if(ok).alias("_ok"),
    )
    med = exact_quantiles(rep, "latency_ms", {"median_latency_ms": 0.5}, ["temperature", "attempt"]).drop("_n")
    out = g.join(med, ["temperature", "attempt"], "left")
    return out.select(
        F.col("temperature").cast("double").alias("temperature"), F.col("attempt").cast("int").alias("attempt"),
        *[F.col(c).cast("bigint").alias(c) for c in ["replies", "timeouts", "http_errors", "pass", "parse_error", "schema_error"]],
        F.when(F.col("_ok") > 0, F.col("pass") / F.col("_ok")).alias("pass_rate"),
        "median_latency_ms",
    )


def explanations_by_request(spark: SparkSession, base_dir: str) -> DataFrame:
    reqs = read_requests(spark, base_dir).select("request_id", ID)
    rep = read_replies(spark, base_dir).join(reqs.select("request_id"), "request_id", "left_semi")
    used = _validated(_used_replies(rep.where(F.col("temperature") == 0.0), ["request_id"]), "body")
    out = reqs.join(used, "request_id", "left")
    return out.select(
        "request_id", ID, "reply_id", F.coalesce("status", F.lit("missing")).alias("status"),
        *[F.when(F.col("status") == "pass", F.col(k)).otherwise(F.lit("null")).alias(k) for k in R.REPLY_FIELDS],
    )


RESULT_COLUMNS = ["request_id", ID, "pred", "prob", "status", "response_source", *R.REPLY_FIELDS]


def explain_frame(requests: DataFrame, spark: SparkSession, base_dir: str, client: ReplyFn | None = None,
                  reply_log: str | None = None) -> DataFrame:
    """Explanations for the given request rows: score, prompt, gate, complete,
    validate.  Requests without a current listing get status 'no_listing';
    gated ones 'blocked' with null fields; the rest the validation status."""
    from casement.ml.training import predict
    from casement.plans.modelling import value_classifier

    model = value_classifier(spark, base_dir)
    listing_cols = read_listings(spark, base_dir).columns
    reqs = requests.select("request_id", ID)
    scored = reqs.join(predict(model, _requested_current(spark, base_dir, reqs)), ID)
    feats = R.features_json(scored.select(*listing_cols), exclude=(ID, "sale_price"))
    prompts = scored.select(
        "request_id", ID, F.col("pred").cast("int").alias("pred"), "prob",
        R.user_prompt(feats, F.col("pred").cast("int"), R.prob_text(F.col("prob"))).alias("user_prompt"),
        F.lit(R.SYSTEM_PROMPT).alias("system_prompt"),
    )
    done = R.validate_frame(complete(prompts, client, reply_log), "response")
    answered = prompts.select("request_id", ID, "pred", "prob").join(done, "request_id").select(
        "request_id", ID, "pred", "prob", "response_source",
        F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.col("status")).alias("status"),
        *[F.when(F.col("blocked"), F.lit(None).cast("string")).otherwise(F.col(k)).alias(k) for k in R.REPLY_FIELDS],
    )
    missing = reqs.join(answered.select("request_id"), "request_id", "left_anti").select(
        "request_id", ID, F.lit(None).cast("int").alias("pred"), F.lit(None).cast("double").alias("prob"),
        F.lit(None).cast("string").alias("response_source"), F.lit("no_listing").alias("status"),
        *[F.lit(None).cast("string").alias(k) for k in R.REPLY_FIELDS],
    )
    return answered.unionByName(missing).select(*RESULT_COLUMNS)


def explain_predictions(spark: SparkSession, base_dir: str, client: ReplyFn | None = None, reply_log: str | None = None) -> DataFrame:
    return explain_frame(read_requests(spark, base_dir), spark, base_dir, client, reply_log)


def explain_at_two_temperatures(spark: SparkSession, base_dir: str, client: ReplyFn | None = None, reply_log: str | None = None) -> DataFrame:
    """Each requested explanation at temperature 0.0 and at 0.7, side by side.

    Both temperatures get the same stored prompt, and each has its own reply log, so a failure
    at one leaves the other's reply alone and a restart sends nothing again that was answered.
    Only the reply at 0.0 is validated.  A gated prompt is never sent ('blocked'); a request
    without a current listing has the status 'no_listing' and nothing else."""
    columns = ["request_id", "pred", "prob", "user_prompt", "system_prompt"]
    prompts = stored(_prompts(spark, base_dir).select(*columns), "prompts")
    head = F.substring(R.strip_space(F.col("response")), 1, 200)
    cool = R.validate_frame(complete(prompts, client, reply_log, temperature=0.0), "response")
    cool = cool.select(
        "request_id", F.col("response_source").alias("t0_source"), head.alias("t0_head"),
        F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.col("status")).alias("t0_status"),
    )
    warm = complete(prompts, client, reply_log, temperature=0.7)
    warm = warm.select("request_id", F.col("response_source").alias("t7_source"), head.alias("t7_head"))
    answered = prompts.select("request_id", "pred", "prob").join(cool, "request_id").join(warm, "request_id")
    out = read_requests(spark, base_dir).select("request_id").join(answered, "request_id", "left")
    return out.select(
        "request_id", "pred", "prob", "t0_source", "t7_source", "t0_head", "t7_head",
        F.coalesce("t0_status", F.lit("no_listing")).alias("t0_status"),
    )
