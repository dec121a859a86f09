"""A random forest that is trained with Spark ML and evaluated as a plain SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillbook.toolkit.scratch import create_scratch_dir, short_lived_scratch

# Either a leaf (fraction of positive rows) or a split (feature index, threshold, left, right).
Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass(frozen=True)
class RandomForest:
    """Decision trees stored as nested tuples of numbers, serialisable with pickle or JSON."""

    trees: tuple[Tree, ...]

    def sql(self, features: str) -> str:
        """Return SQL for the mean tree prediction, given the SQL array expression ``features``."""

        def to_sql(tree: Tree) -> str:
            if isinstance(tree, float):
                return f"{tree!r}D"
            feature, threshold, left, right = tree
            return f"if({features}[{feature}] <= {threshold!r}D, {to_sql(left)}, {to_sql(right)})"

        return f"({' + '.join(map(to_sql, self.trees))}) / {len(self.trees)}"


def fit_forest(
    train_df: DataFrame, num_trees: int, max_depth: int, max_rows: int, seed: int
) -> RandomForest:
    """Fit a forest on up to ``max_rows`` distinct rows of array ``features`` and boolean ``label``.

    Rows are sampled and ordered by hash, so the model does not depend on how the input is
    partitioned. Raises ``ValueError`` unless the sample contains both classes.
    """
    distinct_df = (
        train_df.select("features", col("label").cast("double")).dropna().distinct()
    )
    sample_table = (
        distinct_df.orderBy(xxhash64("features", "label", lit(seed)))
        .limit(max_rows)
        .toArrow()
    )
    if len(sample_table["label"].unique()) < 2:
        raise ValueError("a forest needs examples of both labels")
    spark = train_df.sparkSession
    sample_df = spark.createDataFrame(sample_table).coalesce(1)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    classifier.setFeatureSubsetStrategy("0.5").setMinInstancesPerNode(2)
    model = classifier.fit(
        sample_df.withColumn("features", array_to_vector("features"))
    )
    with short_lived_scratch():
        path = f"{create_scratch_dir(spark)}/forest"
        model.save(path)
        node_rows = (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
        )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def build_subtree(tree_id: int, node_id: int) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.impurityStats[1] / sum(node.impurityStats)
        feature, (threshold,), _ = node.split
        return (
            feature,
            threshold,
            build_subtree(tree_id, node.leftChild),
            build_subtree(tree_id, node.rightChild),
        )

    return RandomForest(
        tuple(build_subtree(tree_id, 0) for tree_id in range(num_trees))
    )
