"""Text parsers and filters on hand-written rows."""

from parcelframe.functions import expr as X
from parcelframe.operators import clean
from parcelframe.sources.responses import classified, ingest

RESPONSE = ("response_id long, file_name string, task_id string, fetched_at timestamp, http_status int, "
            "content_type string, body string")


def column(spark, values, make):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in rows.select("i", make("v").alias("out")).orderBy("i").collect()]


def test_numbers_are_parsed_strictly(spark):
    texts = [" 3\t", "3F", "5d", "-2.5", ".5", "1e3", "NaN", "Infinity", "", None, "1 2"]
    assert column(spark, texts, X.number) == [3.0, None, None, -2.5, 0.5, 1000.0, None, None, None, None, None]
    assert column(spark, [" 12,300", "5d", "-"], X.money) == [12300.0, None, None]


def test_all_white_space_counts_as_blank(spark):
    floors = ["\t3\n", "\t", "", None, "nAn", "None", "none", "-1", "　"]
    assert column(spark, floors, clean.floor_text) == ["3", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "none", "-1", "Unknown"]
    assert column(spark, ["\t\n", "x", None], X.is_blank) == [True, False, True]


def test_ordinary_uses_stay_and_special_ones_go(spark):
    uses = ["의료시설", "교육연구시설", "위락시설", "기타", None, "종교시설", "묘지관련시설"]
    deals = spark.createDataFrame([(u, None, None, None) for u in uses],
                                  "buildingUse string, dealingGbn string, buyerGbn string, slerGbn string")
    assert [r.buildingUse for r in clean.drop_share_and_special(deals).collect()] == uses[:5]


def test_a_missing_task_id_stays_missing(spark):
    """Made-up responses: the one without a task id is not merged into the task of its file name."""
    import datetime

    body = '{"resultCode": "00", "items": [{"sggCd": "11110"}]}'
    rows = [(i, "11110_202401.json", task, datetime.datetime(2024, 2, i), 200, "json", body) for i, task in ((1, "11110_202401"), (2, None))]
    responses = spark.createDataFrame(rows, RESPONSE)
    assert {r.response_id: r.task_id for r in classified(responses).collect()} == {1: "11110_202401", 2: None}
    assert sorted(r.response_id for r in ingest(responses).collect()) == [1, 2]
