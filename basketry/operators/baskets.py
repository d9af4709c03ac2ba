"""Items bought together: by the same buyer on the same day."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import attach_per_key
from basketry.schema import ITEM, TS, USER
from basketry.session import materialize, shuffle_partitions

#: Items from which a basket counts as large.
LARGE_BASKET = 100
#: Items of one block at most, and items in baskets, listed pairs or listed companions that one task holds.
BLOCK_ITEMS, PART_ROWS = 30_000, 2_000_000
#: Counts and pairs worked on at a time, few enough to stay in a processor's cache.
CELLS = 500_000


def companions(lines: DataFrame, best: int = 5, large: int = LARGE_BASKET) -> DataFrame:
    """Each item's ``best`` companions by the number of baskets that hold both.

    Returns ``item_id``, ``rank``, ``companion_id``, ``baskets_together``, and ``share``,
    their part of all baskets with the item. A basket holds the distinct items of one
    buyer and day; ties go to the smaller companion.

    Pairs of small baskets are listed and added up. Large baskets would list too many: their
    items are dealt into blocks, and a task counts the pairs between two blocks over all
    baskets, so that even one huge basket is spread over many tasks. It returns each item's
    best companions only.
    """
    bought = lines.select(F.col(USER).alias("buyer"), F.to_date(TS).alias("day"), F.col(ITEM).alias("item")).na.drop().distinct()
    bought = materialize(bought, "basket-items")
    sizes = materialize(bought.groupBy("buyer", "day").agg(F.count("*").alias("items")), "basket-sizes")
    many = sizes.where(F.col("items") > large).select("buyer", "day")
    small = bought.join(many, ["buyer", "day"], "left_anti").groupBy("buyer", "day").agg(F.sort_array(F.collect_list("item")).alias("items"))
    later = F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b")
    listed = small.select("items", F.posexplode("items").alias("place", "a")).select("a", later).groupBy("a", "b").agg(F.count("*").alias("n"))
    pairs = _best_pairs(listed, bought.join(many, ["buyer", "day"], "left_semi"), sizes, best, large)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("n"), "companion"))
    first = pairs.withColumn("rank", rank).where(F.col("rank") <= best)
    baskets = bought.groupBy("item").agg(F.count("*").alias("baskets"))
    return first.join(baskets, "item").select(
        F.col("item").alias(ITEM), "rank", F.col("companion").alias("companion_id"), F.col("n").alias("baskets_together"), (F.col("n") / F.col("baskets")).alias("share"),
    ).withColumn("rank", F.col("rank").cast("bigint"))


def recommend(lines: DataFrame, best: int = 5) -> DataFrame:
    """The ``best`` items to recommend to each buyer: companions of what they bought that
    they have not bought.

    Candidates are ordered by how many of the buyer's items have them as a companion
    (``supporting_items``), then by the baskets that hold both, then by item.

    Each of a buyer's items goes to the buyer's task once, as one row with all its companions.
    There the companions are listed, added up and ranked without being sent again.
    """
    held = materialize(lines.select(USER, ITEM).na.drop().distinct(), "items-of-buyers")
    offer = F.collect_list(F.struct(F.col("companion_id").alias(ITEM), "baskets_together")).alias("offers")
    offers = companions(lines, best).groupBy(ITEM).agg(offer)
    offers = offers.join(held.groupBy(ITEM).agg(F.count("*").alias("buyers")), ITEM)
    rows = held.count()
    parts = max(shuffle_partitions(held.sparkSession), -(-rows * (best + 1) // PART_ROWS))
    # A popular item's buyers stay where they are; its few companions are sent to them.
    offered = attach_per_key(held, offers, ITEM, "buyers", rows).repartition(parts, USER)
    # The item itself is listed without baskets, to tell what the buyer has. Companions have
    # companions themselves, so no item that could be recommended is missing here.
    itself = F.struct(ITEM, F.lit(None).cast("bigint").alias("baskets_together"))
    candidates = offered.select(USER, F.inline(F.concat("offers", F.array(itself)))).groupBy(USER, ITEM).agg(
        F.count("baskets_together").alias("supporting_items"), F.sum("baskets_together").alias("baskets_together"), F.count("*").alias("listed")
    )
    order = Window.partitionBy(USER).orderBy(F.desc("supporting_items"), F.desc("baskets_together"), ITEM)
    ranked = candidates.where("listed = supporting_items").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(USER, F.col("rank").cast("bigint").alias("rank"), ITEM, "supporting_items", "baskets_together")


def _best_pairs(listed: DataFrame, bought: DataFrame, sizes: DataFrame, best: int, large: int) -> DataFrame:
    """``item``, ``companion`` and the number ``n`` of baskets that hold both, for the ``best``
    companions of every item at least. ``listed`` has the pairs ``a < b`` of small baskets,
    ``bought`` the items of large ones."""
    both = F.inline(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("companion")), F.struct(F.col("b").alias("item"), F.col("a").alias("companion"))))
    rows, items = bought.agg(F.count("*"), F.count_distinct("item")).first()
    if not rows:
        return listed.select(both, "n")
    small = sizes.where(F.col("items") <= large).agg(F.sum(F.expr("items * (items - 1) div 2"))).first()[0] or 0
    # Two blocks of baskets' items meet in a task, and one in half the square of their number of listed pairs.
    blocks = max(1, -(-items // BLOCK_ITEMS), -(-2 * rows // PART_ROWS), math.isqrt(2 * small // PART_ROWS))

    def block(item: str) -> Column:
        return F.pmod(F.xxhash64(item), F.lit(blocks)).cast("int")

    held = bought.groupBy("buyer", F.unix_date("day").alias("day"), block("item").alias("block")).agg(F.collect_list("item").alias("items"))
    sent = held.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "buyer", "day", "items"
    )
    known = listed.select(F.least(block("a"), block("b")).alias("low"), F.greatest(block("a"), block("b")).alias("high"), block("a").alias("block"), "a", "b", "n")

    def count(baskets: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        low, high = (baskets if len(baskets) else pairs)[["low", "high"]].iloc[0]
        number = baskets.groupby(["buyer", "day"]).ngroup().to_numpy()
        sides = {}
        for side in {low, high}:
            own = (baskets["block"] == side).to_numpy()
            lists = baskets["items"][own]
            items = np.concatenate([np.zeros(0, dtype=np.int64), *lists])
            sides[side] = items, np.repeat(number[own], lists.map(len).to_numpy(dtype=np.int64))
        a, b, n = (pairs[name].to_numpy() for name in ("a", "b", "n"))
        item, companion, n = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([n, n])
        # A listed pair starts in the block of its item.
        first = (pairs["block"] == low).to_numpy()
        starts = {low: np.concatenate([first, ~first]), high: np.concatenate([~first, first])} if low != high else {low: np.full(len(n), True)}
        found = [
            _best_companions(*sides[side], *sides[high if side == low else low], item[own], companion[own], n[own], best)
            for side, own in starts.items()
        ]
        return pd.concat(found)

    return sent.groupBy("low", "high").cogroup(known.groupBy("low", "high")).applyInPandas(count, "item long, companion long, n long")


def _best_companions(
    items: np.ndarray, baskets: np.ndarray, others: np.ndarray, other_baskets: np.ndarray,
    item: np.ndarray, companion: np.ndarray, n: np.ndarray, best: int,
) -> pd.DataFrame:
    """The ``best`` of ``others`` for each of ``items`` by the baskets that hold both, to which
    those of the pairs ``item``, ``companion``, ``n`` are added. Pairs of other items stay as they are."""
    rows, row = np.unique(items, return_inverse=True)
    listed = np.isin(item, rows)
    found = [(item[~listed], companion[~listed], n[~listed])]
    item, companion, n = item[listed], companion[listed], n[listed]
    columns, column = np.unique(np.concatenate([others, companion]), return_inverse=True)
    if not len(rows) or not len(columns):
        return _frame(found)
    width = len(columns)
    # The other items basket by basket, and the baskets item by item.
    order = np.argsort(other_baskets, kind="stable")
    contents = column[: len(others)][order]
    ends = np.cumsum(np.bincount(other_baskets, minlength=baskets.max() + 1))
    order = np.argsort(row, kind="stable")
    row, baskets = row[order], baskets[order]
    sizes = np.diff(ends, prepend=0)[baskets]
    begins = ends[baskets] - sizes
    order = np.argsort(item, kind="stable")
    pair_row, pair_column, n = np.searchsorted(rows, item[order]), column[len(others) :][order], n[order]
    # Items are taken in runs, as many as there is room for.
    work = np.cumsum(np.bincount(row, weights=sizes, minlength=len(rows)) + width) // CELLS
    edges = [0, *(np.flatnonzero(np.diff(work)) + 1), len(rows)]
    for start, end in zip(edges, edges[1:], strict=False):
        own = slice(*np.searchsorted(row, [start, end]))
        size = sizes[own]
        passed = np.cumsum(size) - size
        places = np.repeat(begins[own] - passed, size) + np.arange(size.sum())
        cells = np.repeat((row[own] - start) * width, size) + contents[places]
        counts = np.bincount(cells, minlength=(end - start) * width).reshape(-1, width)
        own = slice(*np.searchsorted(pair_row, [start, end]))
        counts[pair_row[own] - start, pair_column[own]] += n[own]
        every = np.arange(end - start)
        itself = np.minimum(np.searchsorted(columns, rows[start:end]), width - 1)
        same = columns[itself] == rows[start:end]
        counts[every[same], itself[same]] = 0
        for _ in range(min(best, width)):
            # The first of equal counts is that of the smallest companion.
            top = counts.argmax(axis=1)
            most = counts[every, top]
            some = most > 0
            found.append((rows[start:end][some], columns[top[some]], most[some]))
            counts[every, top] = 0
    return _frame(found)


def _frame(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(("item", "companion", "n"), zip(*found, strict=True), strict=True)})
