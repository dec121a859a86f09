"""Market basket analysis: exact product co-occurrence counts for baskets of any size.

Three optimizations limit the quadratic cost of generating pairs from large baskets:

* Products in fewer than ``min_orders`` baskets cannot be in a frequent pair and are pruned first.
* The 63 largest baskets (*giant baskets*) are counted with a bitmask: each product has one bit per
  giant basket, and a pair's count includes the bits set for both products. A giant basket only
  needs to generate pairs that are frequent in giant baskets alone, so it only pairs products
  that also appear in at least ``min_orders - 1`` larger giant baskets.
* Large baskets are hash-partitioned into blocks, and each pair of blocks is processed separately,
  so no task has to hold an entire large basket in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.scratch import materialize

MAX_GIANT_BASKETS = 63


def product_pairs(
    fact: DataFrame, min_orders: int = 5, block_size: int = 256
) -> DataFrame:
    """Return product pairs that share at least ``min_orders`` invoices, with their lift."""
    items = materialize(fact.select("invoice_no", "product_key").dropna().distinct())
    basket_sizes = materialize(
        items.groupBy("invoice_no").agg(count("*").alias("size"))
    )
    enriched_items = lookup_join(
        items, _find_large_baskets(basket_sizes, block_size), "invoice_no"
    )
    enriched_items = enriched_items.fillna({"bit": 0, "blocks": 1})
    frequent_products = materialize(
        enriched_items.groupBy("product_key")
        .agg(count("*").alias("orders"), bit_or("bit").alias("bits"))
        .filter(col("orders") >= min_orders)
    )
    candidates = lookup_join(
        enriched_items,
        frequent_products.drop("orders"),
        "product_key",
        "inner",
        keys_from=items,
    )
    pairs = enriched_pairs = materialize(_find_frequent_pairs(candidates, min_orders))
    for side in "ab":
        join_key = f"product_key_{side}"
        order_counts = frequent_products.select("product_key", "orders").toDF(
            join_key, f"orders_{side}"
        )
        enriched_pairs = lookup_join(
            enriched_pairs, order_counts, join_key, keys_from=pairs
        )
    basket_count = basket_sizes.agg(count("*")).scalar()
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    lift = col("pair_orders").cast("double") * basket_count / lift_denominator
    return enriched_pairs.select(
        *pairs.columns, "orders_a", "orders_b", lift.alias("lift")
    )


def _find_large_baskets(basket_sizes: DataFrame, block_size: int) -> DataFrame:
    """Return giant baskets with their ``bit`` (lowest for the largest) and multi-block baskets."""
    largest_first = [desc("size"), "invoice_no"]
    giant_baskets = (
        basket_sizes.orderBy(*largest_first)
        .limit(MAX_GIANT_BASKETS)
        .withColumn("place", row_number().over(Window.orderBy(*largest_first)))
        .select("invoice_no", expr("shiftleft(1L, place - 1)").alias("bit"))
    )
    return materialize(
        basket_sizes.join(broadcast(giant_baskets), "invoice_no", "left")
        .select("invoice_no", "bit", ceil(col("size") / block_size).alias("blocks"))
        .filter(isnotnull("bit") | (col("blocks") > 1))
    )


def _find_frequent_pairs(items: DataFrame, min_orders: int) -> DataFrame:
    in_regular_basket = col("bit") == 0
    shared_bits = col("a.bits").bitwiseAND(col("b.bits"))

    def count_larger_baskets(bitmask: Column) -> Column:
        return bit_count(bitmask.bitwiseAND(col("bit") - 1))

    candidates = items.filter(
        in_regular_basket | (count_larger_baskets(col("bits")) >= min_orders - 1)
    )
    return (
        _generate_cooccurrences(candidates)
        .filter(
            in_regular_basket | (count_larger_baskets(shared_bits) == min_orders - 1)
        )
        .groupBy(
            least("a.product_key", "b.product_key").alias("product_key_a"),
            greatest("a.product_key", "b.product_key").alias("product_key_b"),
        )
        .agg(
            (count_if(in_regular_basket) + F.max(bit_count(shared_bits))).alias(
                "pair_orders"
            )
        )
        .filter(col("pair_orders") >= min_orders)
    )


def _generate_cooccurrences(items: DataFrame) -> DataFrame:
    """Return one ``(bit, a, b)`` row per unordered product pair in each basket."""
    own_block = col("own")
    other_block = col("other")
    item = struct("product_key", "bits")
    block_keys = [
        least(own_block, other_block).alias("low"),
        greatest(own_block, other_block).alias("high"),
    ]
    block_pairs = (
        items.withColumn("own", pmod(xxhash64("product_key"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy("invoice_no", "bit", *block_keys)
        .agg(
            collect_list(when(own_block <= other_block, item)).alias("low_items"),
            collect_list(when(own_block >= other_block, item)).alias("high_items"),
        )
    )
    is_canonical_pair = (col("low") < col("high")) | (
        col("a.product_key") < col("b.product_key")
    )
    return (
        block_pairs.withColumn("a", explode("low_items"))
        .withColumn("b", explode("high_items"))
        .filter(is_canonical_pair)
        .select("bit", "a", "b")
    )
