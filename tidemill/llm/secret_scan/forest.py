"""A random forest trained with MLlib and compiled to a plain SQL expression for inference."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemill.llm.corpus import text_or_empty
from tidemill.llm.secret_scan.features import feature_array
from tidemill.workspace import materialize, working_folder

MAX_TRAINING_ROWS = 100_000

_INPUTS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class Forest:
    """One SQL expression per tree, each mapping the feature array ``x`` to a probability."""

    trees: tuple[str, ...]

    def scores(self, features_col: str) -> Column:
        """Return the mean probability across trees for each feature array in ``features_col``."""
        sum_expr = " + ".join(self.trees)
        return F.expr(
            f"transform(`{features_col}`, x -> ({sum_expr}) / {len(self.trees)})"
        )


def train_forest(
    findings: DataFrame,
    trees: int = 20,
    max_depth: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> Forest:
    """Fit a forest to findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    At most ``max_rows`` findings are sampled by hash. Unlabelled rows are dropped and null strings
    are treated as empty. The sample must contain both classes.
    """
    inputs = [text_or_empty(name) for name in _INPUTS]
    labelled = findings.select(
        *_INPUTS, F.col("is_secret").cast("double").alias("label")
    )
    row_hash = F.xxhash64(*labelled.columns, F.lit(seed))
    sampled = labelled.dropna(subset="label").orderBy(row_hash).limit(max_rows)
    training_data = materialize(
        sampled.select(
            "label", array_to_vector(feature_array(*inputs)).alias("features")
        )
    )
    if tuple(training_data.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("Training needs both real secrets and false positives.")

    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    spark = findings.sparkSession
    with working_folder(spark) as work_dir:
        classifier.fit(training_data).save(f"{work_dir}/forest")
        node_rows = (
            spark.read.parquet(f"{work_dir}/forest/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    return Forest(tuple(_subtree_to_sql(nodes, tree_id, 0) for tree_id in range(trees)))


def _subtree_to_sql(
    nodes: Mapping[tuple[int, int], Row], tree_id: int, node_id: int
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / (sum(node.impurityStats) or 1)!r}D"
    left, right = (
        _subtree_to_sql(nodes, tree_id, child)
        for child in (node.leftChild, node.rightChild)
    )
    (threshold,) = node.split.leftCategoriesOrThreshold
    return f"if(x[{node.split.featureIndex}] <= {threshold!r}D, {left}, {right})"
