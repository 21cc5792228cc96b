import datetime
from pathlib import Path

from parcelframe.sources.csvfiles import read_csv, write_csv


def test_csv_round_trip_keeps_every_character(spark, scratch):
    """Made-up texts that CSV readers like to change."""
    texts = ["007", "1,234", "5.0", "NaN", "None", "-", "", None, " pad ", 'a "b" c', "back\\slash\\", "line\nbreak", "cr\r\nlf", "한글 é", '"', "#x", "\t", '""']
    when = datetime.datetime(2024, 1, 2, 3, 4, 5, 678901)
    df = spark.createDataFrame([(t, i, when, t) for i, t in enumerate(texts)], "a string, i int, at timestamp, z string").repartition(2)
    write_csv(df, f"{scratch}/out")
    assert all(p.read_bytes().startswith(b"\xef\xbb\xbfa,i,at,z\n") for p in Path(f"{scratch}/out").glob("part-*"))
    rows = read_csv(spark, f"{scratch}/out", df.schema).orderBy("i").collect()
    assert [(r.a, r.i, r.at, r.z) for r in rows] == [(t, i, when, t) for i, t in enumerate(texts)]
