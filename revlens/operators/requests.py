"""Crawl requests and crawler replies.

A request is JSON configuration: either ``{job_id, url, product_id?,
review_cnt?}`` for one product or ``{job_id, url_list}`` for several.  These
operators validate and route every request, build the crawler call, and
judge the crawler's replies, all as per-row projections over the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.plan import computed

MULTI_ENDPOINT = "/crawl/product_multi"
SINGLE_ENDPOINT = "/crawl/product_one"
# Message used when the crawler reports a job as already running without one.
BUSY_MESSAGE = "작업이 이미 실행 중입니다."
_JSON_OPTS = {"ignoreNullFields": "false"}


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def routed_requests(requests: DataFrame) -> DataFrame:
    """Every request with shape, endpoint, body (JSON text) and reject_reason.

    ``url_list`` holding a JSON array (even empty) makes a multi-product
    crawl; anything else is single.  Values are passed on as given: an absent
    ``review_cnt`` becomes 0 while an explicit null stays null, and
    ``product_id`` is added only when it is a non-empty string.
    """
    df = computed(requests, "_v", jsonx.parse_json_exact(F.col("conf")))
    v = F.col("_v")
    obj = jsonx.text_is_object(F.col("conf"), v)
    multi = obj & jsonx.is_array(v, "$.url_list")
    n_urls = F.array_size(F.try_variant_get(v, "$.url_list", "array<variant>"))
    url = jsonx.get_string(v, "$.url")
    product = jsonx.get_string(v, "$.product_id")
    review_cnt = F.when(jsonx.has_key(v, "$.review_cnt"), _field(v, "$.review_cnt")).otherwise(
        F.parse_json(F.lit("0")))
    reject = (
        F.when(~obj, "invalid_json")
        .when(multi & (n_urls == 0), "empty_url_list")
        .when(~multi & (F.coalesce(F.length(url), F.lit(0)) == 0), "missing_url")
    )
    multi_body = F.to_json(F.struct(_field(v, "$.url_list").alias("url_list"),
                                    _field(v, "$.job_id").alias("job_id")), _JSON_OPTS)
    single = [url.alias("url"), _field(v, "$.job_id").alias("job_id"), review_cnt.alias("review_cnt")]
    single_body = F.when(
        F.coalesce(F.length(product), F.lit(0)) > 0,
        F.to_json(F.struct(*single, product.alias("product_id")), _JSON_OPTS),
    ).otherwise(F.to_json(F.struct(*single), _JSON_OPTS))
    accepted = reject.isNull()
    return df.select(
        "request_id",
        F.when(multi, "multi").when(obj, "single").alias("shape"),
        F.when(accepted, F.when(multi, MULTI_ENDPOINT).otherwise(SINGLE_ENDPOINT)).alias("endpoint"),
        F.when(accepted, F.when(multi, multi_body).otherwise(single_body)).alias("body"),
        reject.alias("reject_reason"),
    )


def crawl_request_classify(requests: DataFrame) -> DataFrame:
    return routed_requests(requests).select("request_id", "shape")


def crawl_request_dispatch(requests: DataFrame) -> DataFrame:
    return routed_requests(requests)


def crawl_request_build(requests: DataFrame) -> DataFrame:
    return routed_requests(requests).where(F.col("reject_reason").isNull()).select(
        "request_id", "endpoint", "body")


def judge_responses(responses: DataFrame) -> DataFrame:
    """Crawler replies judged 'success' or 'failed', with the failure message.

    Failure: HTTP status 400 or above; a JSON body that is not an object; or
    an object whose ``status`` is exactly the string 'processing'.  Plain-text
    and empty bodies, and other statuses, succeed.
    """
    df = computed(responses, "_v", jsonx.parse_json_exact(F.col("body")))
    v = F.col("_v")
    obj = jsonx.text_is_object(F.col("body"), v)
    http_error = F.col("http_status") >= 400
    busy = obj & F.coalesce(jsonx.get_string(v, "$.status") == "processing", F.lit(False))
    failed = http_error | (v.isNotNull() & ~obj) | busy
    message = F.when(
        ~http_error & busy,
        F.when(jsonx.has_key(v, "$.message"), jsonx.get_text(v, "$.message")).otherwise(F.lit(BUSY_MESSAGE)),
    )
    return df.select(
        "job_id", "responded_at", "http_status", "body",
        F.when(failed, "failed").otherwise("success").alias("result"),
        message.alias("message"),
    )


def crawl_response_classify(responses: DataFrame) -> DataFrame:
    return judge_responses(responses).drop("body")


def crawl_start_register(responses: DataFrame) -> DataFrame:
    """Judged replies plus the start time of each job the crawler accepted.

    ``first_start`` marks per job the earliest success (ties by body text).
    The earliest success is found with a ``min(struct)`` aggregate, which
    combines map-side, and joined back on the whole reply.
    """
    judged = judge_responses(responses)
    ok = F.col("result") == "success"
    order = ["responded_at", "body", "http_status"]
    first = (judged.where(ok).groupBy("job_id").agg(F.min(F.struct(*order)).alias("_f"))
             .select("job_id", *[F.col(f"_f.{c}").alias(c) for c in order])
             .withColumn("_first", F.lit(True)))
    j = judged.join(first, ["job_id", *order], "left")
    return j.select(
        "job_id", "responded_at", "http_status", "result", "message",
        F.when(ok, F.col("responded_at")).alias("started_at"),
        (ok & F.coalesce(F.col("_first"), F.lit(False))).alias("first_start"),
    )


# The same results stated as SQL (DuckDB, tables registered as views under
# their names); tests compare the Spark jobs with it.
CRAWL_REQUEST_CLASSIFY_SQL = """
WITH r AS (SELECT request_id, TRY_CAST(conf AS JSON) AS j FROM crawl_requests)
SELECT request_id,
       CASE WHEN json_type(j) = 'OBJECT' THEN
            CASE WHEN json_type(j, '$.url_list') = 'ARRAY' THEN 'multi' ELSE 'single' END
       END AS shape
FROM r
"""

CRAWL_RESPONSE_CLASSIFY_SQL = """
WITH r AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM crawl_responses),
b AS (
  SELECT *, j IS NOT NULL AS is_json, coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
         coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.status') = 'VARCHAR'
                  AND json_extract_string(j, '$.status') = 'processing', false) AS busy
  FROM r)
SELECT job_id, responded_at, http_status,
       CASE WHEN http_status >= 400 OR (is_json AND NOT is_obj) OR busy THEN 'failed' ELSE 'success' END AS result,
       CASE WHEN http_status < 400 AND busy THEN
            CASE WHEN json_exists(j, '$.message') THEN json_extract_string(j, '$.message')
                 ELSE '작업이 이미 실행 중입니다.' END
       END AS message
FROM b
"""
