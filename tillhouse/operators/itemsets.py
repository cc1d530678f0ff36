"""Exact frequent itemset mining up to a given itemset size, for baskets of any width.

Itemsets grow by one item per level: frequent itemsets that share all but their last item are combined within
the baskets that contain them (Zaki, "Scalable algorithms for association mining", 2000). The strategy depends
on basket width:

* A narrow basket is stored as one short array from which candidates are enumerated. Work per item is bounded.
* A wide basket is never collected into an array. It stays one row per item and is probed for candidates
  generated elsewhere. It generates its own candidates only from items that also occur in enough wider
  baskets, so the widest baskets generate none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.repeats import top_n_per_group
from tillhouse.sources.scratch import materialize, materialize_with_count

MAX_NARROW_BASKET_WIDTH = 256


@dataclass(frozen=True)
class Baskets:
    """Baskets at one level, each projected to the items that extend the itemset in the ``prefix`` columns.

    ``narrow`` has columns (basket, *prefix, items), with items sorted ascending. ``wide`` has columns (basket,
    width, *prefix, item), or is None if no basket is wider than ``width_limit``.
    """

    narrow: DataFrame
    wide: DataFrame | None
    width_limit: int
    prefix: tuple[str, ...] = ()

    def count(self) -> int:
        """Return the number of baskets."""
        return self.narrow.count() + (
            0 if self.wide is None else self.wide.select("basket").distinct().count()
        )

    def item_supports(self) -> DataFrame:
        """Return (item, support), where support is the number of baskets containing the item."""
        items = self.narrow.select(F.explode("items").alias("item"))
        if self.wide is not None:
            items = items.union(self.wide.select("item"))
        return items.groupBy("item").agg(F.count("*").alias("support"))


def build_baskets(
    entries: DataFrame, width_limit: int = MAX_NARROW_BASKET_WIDTH, min_support: int = 1
) -> Baskets:
    """Split (basket, item) entries into narrow and wide baskets, deduplicating the items in each.

    ``width_limit`` only selects between two exact strategies and never affects the result. Items with fewer than
    ``min_support`` entries cannot be in a frequent itemset and are pruned, but their baskets are still counted.
    """
    frequent_items = materialize(
        entries.groupBy("item").count().filter(F.col("count") >= min_support),
        "common-items",
    )
    # Widths are computed per basket hash; a collision only causes a narrow basket to be treated as wide.
    entries = entries.withColumn("fingerprint", F.xxhash64("basket"))
    widths = entries.groupBy("fingerprint").agg(F.count("*").alias("width"))
    wide_baskets, wide_count = materialize_with_count(
        widths.filter(F.col("width") > width_limit), "wide-baskets"
    )
    wide = None
    if wide_count:
        wide_entries = entries.join(wide_baskets, "fingerprint").select(
            "basket", "width", "item"
        )
        wide = materialize(wide_entries.distinct(), "wide-entries")
        entries = entries.join(wide_baskets, "fingerprint", "left_anti")
    items = F.sort_array(F.collect_set(F.when(F.isnotnull("count"), F.col("item"))))
    narrow = (
        entries.join(frequent_items, "item", "left")
        .groupBy("basket")
        .agg(items.alias("items"))
    )
    return Baskets(materialize(narrow, "baskets"), wide, width_limit)


def frequent_sets(baskets: Baskets, min_support: int, max_size: int) -> DataFrame:
    """Return (items, support) for each itemset of size 2 to ``max_size`` in at least ``min_support`` baskets."""
    prefix = baskets.prefix
    item_columns = [*prefix, "a", "b"]
    narrow_matches = _generate_narrow_candidates(baskets)
    supports = narrow_matches.groupBy(*item_columns).agg(F.count("*").alias("support"))
    wide_matches = None
    if baskets.wide is not None:
        supports = materialize(supports, "narrow-supports")
        wide_matches = materialize(
            _match_wide_baskets(baskets, supports, min_support), "wide-holdings"
        )
        supports = supports.unionByName(
            wide_matches.select(*item_columns, F.lit(1).alias("support"))
        )
        supports = supports.groupBy(*item_columns).agg(
            F.sum("support").alias("support")
        )

    frequent = supports.filter(F.col("support") >= min_support)
    if len(item_columns) >= max_size:
        return frequent.select(F.array(*item_columns).alias("items"), "support")

    frequent = materialize(frequent, "frequent-sets")
    next_prefix = (*prefix, f"item_{len(prefix) + 1}")

    def extend_prefix(matches: DataFrame) -> DataFrame:
        frequent_matches = matches.join(frequent, item_columns, "left_semi")
        return frequent_matches.withColumnsRenamed({"a": next_prefix[-1], "b": "item"})

    narrow = extend_prefix(narrow_matches).groupBy("basket", *next_prefix)
    narrow = narrow.agg(F.sort_array(F.collect_list("item")).alias("items")).filter(
        F.size("items") > 1
    )
    wide = (
        None
        if wide_matches is None
        else materialize(extend_prefix(wide_matches), "wide-entries")
    )
    next_level = Baskets(
        materialize(narrow, "baskets"), wide, baskets.width_limit, next_prefix
    )
    larger_itemsets = frequent_sets(next_level, min_support, max_size)
    return frequent.select(F.array(*item_columns).alias("items"), "support").union(
        larger_itemsets
    )


def _generate_narrow_candidates(baskets: Baskets) -> DataFrame:
    """Return (basket, *prefix, a, b) for each item pair with a < b in the narrow baskets."""
    first_items = baskets.narrow.select("*", F.posexplode("items").alias("index", "a"))
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return first_items.select(
        "basket", *baskets.prefix, "a", F.explode(later_items).alias("b")
    )


def _match_wide_baskets(
    baskets: Baskets, narrow_supports: DataFrame, min_support: int
) -> DataFrame:
    """Return (basket, width, *prefix, a, b) for wide baskets containing a potentially frequent candidate."""
    wide, prefix = baskets.wide, baskets.prefix
    item_columns = [*prefix, "a", "b"]
    generated = _generate_wide_candidates(baskets, min_support).withColumn(
        "support", F.lit(0)
    )
    candidates = (
        narrow_supports.unionByName(generated)
        .groupBy(*item_columns)
        .agg(F.sum("support").alias("support"))
    )

    wide_supports = wide.groupBy(*prefix, "item").count()
    for side in ("a", "b"):
        side_supports = wide_supports.withColumnsRenamed(
            {"item": side, "count": f"reach_{side}"}
        )
        candidates = join_aggregate(candidates, side_supports, [*prefix, side], "inner")
    a_is_rarer = F.col("reach_a") <= F.col("reach_b")
    probes = candidates.filter(
        F.col("support") + F.least("reach_a", "reach_b") >= min_support
    ).select(
        *item_columns,
        F.when(a_is_rarer, F.col("a")).otherwise(F.col("b")).alias("item"),
        F.when(a_is_rarer, F.col("b")).otherwise(F.col("a")).alias("other"),
    )
    return (
        probes.join(wide, [*prefix, "item"])
        .join(
            wide.withColumnRenamed("item", "other"),
            ["basket", *prefix, "other"],
            "left_semi",
        )
        .select("basket", "width", *item_columns)
    )


def _generate_wide_candidates(baskets: Baskets, min_support: int) -> DataFrame:
    """Return (*prefix, a, b) for itemsets that may be frequent without appearing in any narrow basket.

    The narrowest basket containing such an itemset is not among the ``min_support - 1`` widest for either item,
    so those entries are excluded. Each basket's remaining entries are self-joined in tiles of bounded size.
    """
    wide, prefix = baskets.wide, baskets.prefix
    entry_keys = ["basket", *prefix, "item"]
    widest = top_n_per_group(
        wide, [*prefix, "item"], [F.desc("width"), "basket"], min_support - 1, "rank"
    )
    eligible = wide.join(widest.select(entry_keys), entry_keys, "left_anti")
    tile_counts = eligible.groupBy("basket", *prefix).agg(
        F.ceil(F.count("*") / baskets.width_limit).alias("tiles")
    )
    tiled = join_aggregate(eligible, tile_counts, ["basket", *prefix]).select(
        *entry_keys,
        F.pmod(F.xxhash64("item"), "tiles"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
    )
    left = tiled.toDF("basket", *prefix, "a", "tile_a", "tile_b")
    right = tiled.toDF("basket", *prefix, "b", "tile_b", "tile_a")
    matched = left.join(right, ["basket", *prefix, "tile_a", "tile_b"])
    return matched.filter(F.col("a") < F.col("b")).select(*prefix, "a", "b")
