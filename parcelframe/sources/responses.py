"""Parsing of raw collection responses (JSON and XML deal payloads) and geocoding answers.

Responses arrive as a table of raw bodies; parsing is ``from_json`` / ``from_xml`` with an
explicit schema in PERMISSIVE mode, so a malformed body yields nulls and a class label
instead of failing the job. No network access happens here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions import expr as X
from parcelframe.sources.tables import DEAL_ITEM_FIELDS

STATE_FILE = "collection_state.json"
QUOTA_TEXT = "LIMITED NUMBER OF SERVICE REQUESTS"
OK_CODES = ["00", "000"]

ITEM_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in DEAL_ITEM_FIELDS])
JSON_SCHEMA = T.StructType([
    T.StructField("resultCode", T.StringType()),
    T.StructField("resultMsg", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM_TYPE)),
    T.StructField("_corrupt_record", T.StringType()),
])
XML_SCHEMA = T.StructType([
    T.StructField("header", T.StructType([T.StructField("resultCode", T.StringType()),
                                          T.StructField("resultMsg", T.StringType())])),
    T.StructField("body", T.StructType([T.StructField("items", T.StructType([
        T.StructField("item", T.ArrayType(ITEM_TYPE))]))])),
])
STATE_SCHEMA = T.StructType([T.StructField("completed", T.ArrayType(T.StringType()))])
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}
# A body that is not complete JSON lands in _corrupt_record with every other field null.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def looks_xml(body: Column) -> Column:
    return body.startswith("<?xml") | body.startswith("<response")


def looks_json(body: Column) -> Column:
    return F.ltrim(body).startswith("{")


def parse_deal_bodies(responses: DataFrame) -> DataFrame:
    """Add ``kind`` (json / xml / other), ``result_code``, ``result_msg`` and ``items``."""
    body = F.col("body")
    js = F.from_json(F.when(looks_json(body), body), JSON_SCHEMA, JSON_OPTIONS)
    xml = F.from_xml(F.when(looks_xml(body), body), XML_SCHEMA, XML_OPTIONS)
    return (responses
            .withColumn("_js", js).withColumn("_xml", xml)
            .withColumn("_js", F.when(F.col("_js._corrupt_record").isNull(), F.col("_js")))
            .withColumn("kind", F.when(looks_xml(body), F.lit("xml"))
                                 .when(looks_json(body), F.lit("json")).otherwise(F.lit("other")))
            .withColumn("result_code", F.when(F.col("kind") == "xml", F.col("_xml.header.resultCode"))
                                        .when(F.col("kind") == "json", F.col("_js.resultCode")))
            .withColumn("result_msg", F.when(F.col("kind") == "xml", F.col("_xml.header.resultMsg"))
                                       .when(F.col("kind") == "json", F.col("_js.resultMsg")))
            .withColumn("items", F.when(F.col("kind") == "xml", F.col("_xml.body.items.item"))
                                  .when(F.col("kind") == "json", F.col("_js.items")))
            .withColumn("xml_parsed", F.col("_xml").isNotNull() & F.col("_xml.header").isNotNull())
            .drop("_js", "_xml"))


def classify(parsed: DataFrame) -> DataFrame:
    """Outcome class per response, first rule that holds:
    state, quota, http_error, xml_ok, json_ok, api_error, parse_error."""
    code_ok = F.col("result_code").isin(OK_CODES)
    xml_ok = (F.col("kind") == "xml") & code_ok
    json_ok = (F.col("kind") == "json") & code_ok & F.col("items").isNotNull()
    status = (F.when(F.col("file_name") == STATE_FILE, F.lit("state"))
               .when(F.col("body").contains(QUOTA_TEXT), F.lit("quota"))
               .when(~F.coalesce(F.col("http_status") == 200, F.lit(False)), F.lit("http_error"))
               .when(xml_ok, F.lit("xml_ok"))
               .when(json_ok, F.lit("json_ok"))
               .when(F.col("result_code").isNotNull(), F.lit("api_error"))
               .otherwise(F.lit("parse_error")))
    ok = status.isin("xml_ok", "json_ok")
    return (parsed.withColumn("status", status)
                  .withColumn("result_code", F.when(F.col("status").isin("xml_ok", "json_ok", "api_error"),
                                                    F.col("result_code")))
                  .withColumn("item_count", F.when(ok, F.coalesce(F.size("items"), F.lit(0))).otherwise(F.lit(0))
                              .cast("int")))


def classified(responses: DataFrame) -> DataFrame:
    return classify(parse_deal_bodies(responses))


def latest_success_per_task(cls: DataFrame) -> DataFrame:
    """Per task, the successful response with the latest fetch time (ties: larger id)."""
    ok = cls.filter(F.col("status").isin("xml_ok", "json_ok"))
    best = ok.groupBy("task_id").agg(F.max(F.struct("fetched_at", "response_id")).alias("_b"))
    return best.select("task_id", F.col("_b.response_id").alias("response_id"))


def item_rows(cls: DataFrame) -> DataFrame:
    """One row per item of each response, ``item_pos`` its 0-based position."""
    return (cls.select("response_id", "task_id", "fetched_at", F.posexplode("items").alias("item_pos", "item"))
               .select("response_id", F.col("item_pos").cast("int"), "task_id", "fetched_at",
                       *[F.col(f"item.{f}").alias(f) for f in DEAL_ITEM_FIELDS]))


def ingest(responses: DataFrame) -> DataFrame:
    """Item rows of each task's latest successful response; order-independent."""
    cls = classified(responses).filter(F.col("status").isin("xml_ok", "json_ok"))
    winners = latest_success_per_task(cls)
    return item_rows(cls.join(winners.select("response_id"), "response_id", "left_semi"))


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses that yield no deal rows, with their outcome class."""
    return (classified(responses).filter(~F.col("status").isin("xml_ok", "json_ok"))
            .select("response_id", "file_name", "task_id", "fetched_at", "http_status", "content_type",
                    "status", "result_code", "body"))


def completed_tasks(responses: DataFrame) -> DataFrame:
    """Task ids listed by the latest collection state file."""
    states = responses.filter(F.col("file_name") == STATE_FILE)
    latest = states.groupBy().agg(F.max(F.struct("fetched_at", "response_id", "body")).alias("s"))
    return (latest.select(F.explode(F.from_json("s.body", STATE_SCHEMA, JSON_OPTIONS)["completed"]).alias("task_id"))
                  .distinct())


# ---- geocoding answers -------------------------------------------------------------------

GEO_DOC = T.StructType([
    T.StructField("x", T.StringType()), T.StructField("y", T.StringType()),
    T.StructField("address", T.StructType([T.StructField("b_code", T.StringType())])),
    T.StructField("road_address", T.StructType([T.StructField("address_name", T.StringType())])),
    T.StructField("region_type", T.StringType()), T.StructField("code", T.StringType()),
])
GEO_SCHEMA = T.StructType([T.StructField("documents", T.ArrayType(GEO_DOC))])


def legal_dong_part(b_code: Column) -> Column:
    """Characters 6-10 of a 10-character legal-dong code; null for any other length."""
    return F.when(F.length(b_code) == 10, F.substring(b_code, 6, 5))


def parse_geocode(geo: DataFrame) -> DataFrame:
    """First document of each address / road geocoding answer."""
    docs = F.from_json("body", GEO_SCHEMA, JSON_OPTIONS)["documents"]
    first = F.get(docs, 0)
    rows = geo.filter(F.col("kind").isin("address", "road")).withColumn("_d", first)
    return rows.select("query_id", "kind", "query", F.col("_d").isNotNull().alias("found"),
                       F.col("_d.address.b_code").alias("b_code"),
                       legal_dong_part(F.col("_d.address.b_code")).alias("umd_cd"),
                       X.number(F.col("_d.y")).alias("lat"), X.number(F.col("_d.x")).alias("lng"),
                       F.col("_d.road_address.address_name").alias("road_address"))


def parse_reverse_geocode(geo: DataFrame) -> DataFrame:
    """Legal-dong code of the first 'B' region of each reverse geocoding answer."""
    docs = F.from_json("body", GEO_SCHEMA, JSON_OPTIONS)["documents"]
    first_b = F.get(F.filter(docs, lambda d: d["region_type"] == "B"), 0)
    rows = geo.filter(F.col("kind") == "reverse").withColumn("_d", first_b)
    return rows.select("query_id", "query", F.col("_d.code").alias("b_code"),
                       legal_dong_part(F.col("_d.code")).alias("umd_cd"))
