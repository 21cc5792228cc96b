"""The most similar earlier rows of each row, within groups of any size."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.session import materialise

PART_ROWS = 200_000
ROW = "g string, part int, ask boolean, src_file string, item_pos int, day long, size double, price double"
FOUND = "src_file string, item_pos int, rank int, comp_src_file string, comp_item_pos int, gap double, comp_price double"
STEP = 0.011  # sizes further apart than this differ in gaps rounded to two decimals


def useful_from(rows: pd.DataFrame, k: int, side: int) -> pd.DataFrame:
    """Rows that may be among the ``k`` best for a row whose size is larger (side 1) or smaller (side -1) than all.

    A row is of no use when ``k`` others are closer in size and not later: whoever may take it may take them.
    The same holds for all but the first ``k`` of a size and day. So the rows that are left grow with the number
    of days, not with that of deals.
    """
    rows = rows.sort_values(["src_file", "item_pos"]).groupby(["size", "day"]).head(k)
    rows = rows.assign(near=-side * rows["size"]).sort_values("near", kind="stable")
    near, day = rows["near"].to_numpy(), rows["day"].to_numpy()
    keep, earliest, passed = np.ones(len(rows), bool), [], 0
    for i in range(len(rows)):
        while near[passed] < near[i] - STEP:
            heapq.heappush(earliest, -day[passed])
            if len(earliest) > k:
                heapq.heappop(earliest)
            passed += 1
        keep[i] = len(earliest) < k or -earliest[0] > day[i]
    return rows[keep].drop(columns="near")


def nearest_in_part(size: np.ndarray, day: np.ndarray, order: np.ndarray, ask: np.ndarray, k: int) -> Iterator[tuple[int, int, int, float]]:
    """(row, rank, comparable, gap) for all rows marked by ``ask``; ``order`` breaks ties.

    Days are gone through from the last to the first, and the rows of each day are taken away before its
    questions are answered. What is left is earlier, and is searched outward from the size in question.
    """
    sizes, node = np.unique(size, return_inverse=True)
    members: list[list[int]] = [[] for _ in sizes]
    by_day = np.lexsort((-order, day))
    for i in by_day.tolist():
        members[node[i]].append(i)
    sizes, left, right = sizes.tolist(), list(range(-1, len(sizes) - 1)), list(range(1, len(sizes) + 1))

    def next_full(x: int, links: list[int]) -> int:
        path = []
        while 0 <= x < len(sizes) and not members[x]:
            path.append(x)
            x = links[x]
        for p in path:
            links[p] = x
        return x

    starts = np.flatnonzero(np.diff(day[by_day], prepend=day[by_day[0]] - 1))
    for a, b in zip(starts[::-1].tolist(), [len(day), *starts[:0:-1].tolist()]):
        today = by_day[a:b].tolist()
        for i in today:
            members[node[i]].pop()
        for i in today:
            if not ask[i]:
                continue
            own, found = size[i], []
            low = next_full(int(node[i]), left)
            high = next_full(int(node[i]) + 1, right)
            while low >= 0 or high < len(sizes):
                down = round(own - sizes[low], 2) if low >= 0 else np.inf
                up = round(sizes[high] - own, 2) if high < len(sizes) else np.inf
                gap = min(down, up)
                if len(found) >= k and gap > found[k - 1][0]:
                    break
                at = low if down <= up else high
                found += [(gap, -day[j], order[j], j) for j in members[at][-k:]]
                if down <= up:
                    low = next_full(low - 1, left)
                else:
                    high = next_full(high + 1, right)
            for rank, (gap, _, _, j) in enumerate(sorted(found)[:k], 1):
                yield i, rank, j, gap


def nearest_earlier(spark: SparkSession, rows: DataFrame, group: list[str], k: int = 5, part_rows: int = PART_ROWS) -> DataFrame:
    """For each row, the ``k`` rows of its group with an earlier ``day`` and the closest ``size``.

    ``rows`` has ``src_file, item_pos, day, size, price`` and the columns of ``group``; rows with a null in the
    group, day or size take no part. The gap in size is rounded to two decimals. Ties go to the later day, then
    to the smaller key. A row without an earlier one in its group has no result.

    The rows are sorted by group and size and cut into parts of about ``part_rows``, so a large group is spread
    over many tasks. Each part gets the few rows of the group's other parts that can matter to it.
    """
    known = rows.dropna(subset=[*group, "day", "size"])
    known = known.select(F.to_json(F.array(*group)).alias("g"), "src_file", F.col("item_pos").cast("int"), F.col("day").cast("long"),
                         F.col("size").cast("double"), F.col("price").cast("double"))
    parts = max(1, -(-known.count() // part_rows))
    # Equal sizes may lie in several parts; the rows that matter of each are exchanged like all others.
    placed = known.repartitionByRange(parts, "g", "size", "day", "src_file", "item_pos").withColumn("part", F.spark_partition_id())
    placed = materialise(spark, placed.withColumn("ask", F.lit(True)).select("g", "part", "ask", "src_file", "item_pos", "day", "size", "price"))
    spread = placed.groupBy("g").agg(F.countDistinct("part").alias("n")).where("n > 1").select("g")

    def thin(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [useful_from(rows, k, side) for side in (1, -1)]
        return pd.concat(sides).drop_duplicates(["src_file", "item_pos", "day", "size"]).assign(ask=False)

    def exchange(rows: pd.DataFrame) -> pd.DataFrame:
        out, by_part = [rows[:0]], [part for _, part in rows.groupby("part")]
        for side, line in ((1, by_part), (-1, by_part[::-1])):
            passed = line[0]
            for part in line[1:]:
                passed = useful_from(passed, k, side)
                out.append(passed.assign(part=part["part"].iloc[0]))
                passed = pd.concat([passed, part])
        return pd.concat(out)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["g", "src_file", "item_pos"], ignore_index=True)
        found, groups = [], np.flatnonzero((rows["g"] != rows["g"].shift()).to_numpy())
        columns = [rows[c].to_numpy() for c in ("size", "day", "ask")]
        for a, b in zip(groups.tolist(), [*groups[1:].tolist(), len(rows)]):
            size, day, ask = (c[a:b] for c in columns)
            found += [(a + i, rank, a + j, gap) for i, rank, j, gap in nearest_in_part(size, day, np.arange(b - a), ask, k)]
        row, rank, other, gap = (np.array(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 4
        own, comparable = rows.iloc[row], rows.iloc[other]
        return pd.DataFrame({"src_file": own["src_file"].to_numpy(), "item_pos": own["item_pos"].to_numpy(), "rank": rank,
                             "comp_src_file": comparable["src_file"].to_numpy(), "comp_item_pos": comparable["item_pos"].to_numpy(),
                             "gap": gap.astype(float), "comp_price": comparable["price"].to_numpy()})

    large = placed.join(spread, "g", "left_semi")
    from_others = large.groupBy("g", "part").applyInPandas(thin, ROW).groupBy("g").applyInPandas(exchange, ROW)
    return placed.select(*from_others.columns).union(from_others).groupBy("part").applyInPandas(search, FOUND)
