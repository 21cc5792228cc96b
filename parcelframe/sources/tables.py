"""Loading the input tables of a data folder.

Every job takes the folder as an argument and reads ``{folder}/{name}.parquet``; Parquet keeps
column pruning and filter pushdown down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "regions", "land_index_raw", "stations", "deals", "deal_responses", "geo_responses",
    "register_titles", "register_units", "address_cache", "feature_cache", "pois",
)

# Payload fields of a deal item, in the order the collection API lists them.
DEAL_ITEM_FIELDS = [
    "sggCd", "sggNm", "umdNm", "jibun", "dealAmount", "buildingAr", "plottageAr", "dealYear",
    "dealMonth", "dealDay", "cdealType", "buildYear", "floor", "buildingType", "buildingUse",
    "landUse", "buyerGbn", "slerGbn", "dealingGbn", "estateAgentSggNm",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).deals``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.data_dir, name)
