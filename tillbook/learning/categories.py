"""Infer product categories from descriptions and basket co-occurrence when the source has none.

Descriptions are first clustered by k-means on TF-IDF vectors. Tokens are hashed, so the vocabulary
is unbounded; a description is usable if it shares a token with another product. Each basket then
gives each of its products one vote, split among the clusters of the other products in it. The votes
categorise products with no usable description and reassign those that are clearly bought with
another category. Baskets are aggregated to one count per cluster, so cost is linear in basket size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from tillbook.functions.numbers import money_sum_or_zero, safe_divide, sum_or_zero
from tillbook.schema import NO_DESCRIPTION
from tillbook.sources.table_set import TableSet
from tillbook.toolkit.folders import new_version
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.scratch import materialize

ASSIGNMENTS_TABLE = "product_categories"
UNCATEGORISED = {"category_id": 0, "category": "[UNCATEGORISED]"}
HASH_BUCKETS = 2**14
# A product's description cluster gets NAME_VOTE_WEIGHT + NAME_SHARE * basket count extra votes.
NAME_VOTE_WEIGHT = 3
NAME_SHARE = 0.25
LABEL_WORDS = 2
SEED = 17


def _extract_shared_tokens(products_df: DataFrame) -> DataFrame:
    """Return each product's alphanumeric tokens with a document frequency (``uses``) above one."""
    tokens = regexp_extract_all(upper("product_description"), lit(r"[\p{L}\p{N}]+"), 0)
    described_df = products_df.filter(col("product_description") != NO_DESCRIPTION)
    tokens_df = described_df.select(
        "product_key", explode(array_distinct(tokens)).alias("word")
    )
    doc_freq_df = tokens_df.groupBy("word").agg(count("*").alias("uses"))
    return lookup_join(tokens_df, doc_freq_df.filter(col("uses") > 1), "word", "inner")


def _cluster_product_names(
    products_df: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[str]] | None:
    """Return the ``cluster`` of each product with a usable description, and the cluster labels."""
    tokens_df = materialize(_extract_shared_tokens(products_df))
    if tokens_df.isEmpty():
        return None
    terms_df = materialize(
        tokens_df.groupBy("product_key").agg(collect_list("word").alias("terms"))
    )
    model = Pipeline(
        stages=[
            HashingTF(numFeatures=HASH_BUCKETS, inputCol="terms", outputCol="counts"),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            # The block solver fails if there are fewer distinct descriptions than clusters.
            KMeans(
                k=num_clusters,
                seed=SEED,
                tol=0.02,
                solver="row",
                predictionCol="cluster",
            ),
        ]
    ).fit(terms_df)
    clustered_df = materialize(
        model.transform(terms_df).select("product_key", "cluster")
    )
    cluster_ids, labels = zip(
        *sorted(_label_clusters(tokens_df.join(clustered_df, "product_key")).collect())
    )
    # K-means can leave a cluster empty, so reindex the rest to contiguous ids.
    contiguous_id = (array_position(lit(list(cluster_ids)), col("cluster")) - 1).cast(
        "int"
    )
    return clustered_df.withColumn("cluster", contiguous_id), list(labels)


def _label_clusters(tokens_df: DataFrame) -> DataFrame:
    """Label each cluster with the tokens that are frequent in it and rare elsewhere."""
    score = (count("*") * count("*") / F.max("uses")).alias("typical")
    rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("typical"), "word")
    )
    ranked_tokens = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        tokens_df.groupBy("cluster", "word")
        .agg(score)
        .withColumn("place", rank)
        .filter(col("place") <= LABEL_WORDS)
        .groupBy("cluster")
        .agg(array_join(ranked_tokens, " / "))
    )


def _compute_basket_votes(
    fact_df: DataFrame, clustered_df: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each product's ``baskets`` count and per-cluster ``votes``, net of the base rate."""
    cluster = col("cluster")
    purchases_df = fact_df.select("invoice_no", "product_key").dropna().distinct()
    items_df = materialize(
        lookup_join(purchases_df, clustered_df, "product_key", keys_from=fact_df)
    )
    count_exprs = [
        array(
            *(count_if(cluster == cluster_id) for cluster_id in range(num_clusters))
        ).alias("counts"),
        count(cluster).alias("named"),
    ]
    global_counts, global_total = items_df.agg(*count_exprs).first()
    other_item_count = col("named") - cluster.isNotNull().cast("int")

    def sum_votes(cluster_id: int) -> Column:
        share = (
            col("counts")[cluster_id] - cluster.eqNullSafe(cluster_id).cast("int")
        ) / other_item_count
        # Round so the result does not depend on floating-point summation order across tasks.
        return F.round(
            F.sum(share - global_counts[cluster_id] / max(global_total, 1)), 6
        )

    return (
        lookup_join(
            items_df, items_df.groupBy("invoice_no").agg(*count_exprs), "invoice_no"
        )
        .filter(other_item_count > 0)
        .groupBy("product_key")
        .agg(
            count("*").alias("baskets"),
            array(*map(sum_votes, range(num_clusters))).alias("votes"),
        )
    )


def assign_categories(
    fact_df: DataFrame, products_df: DataFrame, num_categories: int = 20
) -> DataFrame:
    """Assign each product a 1-based ``category_id`` and a ``category`` label made of top tokens.

    A product stays uncategorised, with id 0, if neither it nor any product bought with it has a
    usable description.
    """
    catalog_df = products_df.select("product_key", "stock_code", "product_description")
    clustering = _cluster_product_names(products_df, num_categories)
    if clustering is None:
        return catalog_df.withColumns(
            {name: lit(value) for name, value in UNCATEGORISED.items()}
        )

    clustered_df, labels = clustering
    name_votes = NAME_VOTE_WEIGHT + NAME_SHARE * col("baskets")
    scores = transform(
        "votes",
        lambda votes, i: votes + when(col("cluster") == i, name_votes).otherwise(0),
    )
    category_id = coalesce(
        array_position(scores, array_max(scores)), col("cluster") + 1
    )
    return (
        catalog_df.join(clustered_df, "product_key", "left")
        .join(
            _compute_basket_votes(fact_df, clustered_df, len(labels)),
            "product_key",
            "left",
        )
        .select(*catalog_df.columns, category_id.cast("int").alias("category_id"))
        .withColumn("category", get(lit(labels), col("category_id") - 1))
        .fillna(UNCATEGORISED)
    )


def category_revenue(fact_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Aggregate products, units and revenue by category. Unmatched sales count as uncategorised."""
    product_sales_df = fact_df.groupBy("product_key").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    best_seller = when(
        isnotnull("stock_code"), struct("revenue", "product_description")
    )
    totals_df = (
        assignments_df.join(product_sales_df, "product_key", "full")
        .fillna(UNCATEGORISED)
        .groupBy(*UNCATEGORISED)
        .agg(
            count("stock_code").alias("products"),
            F.max(best_seller)["product_description"].alias("best_seller"),
            sum_or_zero("units").alias("units"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return totals_df.withColumn(
        "revenue_share", safe_divide(col("revenue"), total_revenue)
    )


def learn_categories(
    fact_df: DataFrame, products_df: DataFrame, output: str, num_categories: int = 20
) -> DataFrame:
    """Write the category assignments and return revenue by category."""
    with new_version(fact_df.sparkSession, output) as version:
        tables = TableSet(version)
        assignments_df = tables.replace(
            ASSIGNMENTS_TABLE, assign_categories(fact_df, products_df, num_categories)
        )
        tables.write_manifest()
    return category_revenue(fact_df, assignments_df)
