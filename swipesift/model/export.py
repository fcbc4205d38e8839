"""Export fitted trees to MLlib for scoring and persistence."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from swipesift.model.bins import Bins
from swipesift.model.nodes import Tree
from swipesift.sources.files import generate_unique_name
from swipesift.sources.scratch import scoped_scratch_dir, short_lived_scratch
from swipesift.sources.tables import create_local_df

_NODE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("tree_no", "id", "left_id", "right_id", "slot", "n_categories"), pa.int32()
    )
    | {"goes_left": pa.list_(pa.float64()), "n_rows": pa.int64()}
    | dict.fromkeys(("total", "gain"), pa.float64())
)
# Node impurity (variance) does not affect the results, so it is written as NaN.
_NODE_DATA_SQL = """struct(
    id, total / n_rows AS prediction, double('NaN') AS impurity,
    array(double(n_rows), total, double('NaN')) AS impurityStats, n_rows AS rawCount, gain,
    left_id AS leftChild, right_id AS rightChild,
    struct(slot AS featureIndex, goes_left AS leftCategoriesOrThreshold,
           n_categories AS numCategories) AS split) AS nodeData"""


def _build_node_table(tree_no: int, tree: Tree, bins: Bins) -> pa.Table:
    # Sorting node numbers by their binary strings gives a preorder traversal.
    mllib_ids = {node_no: i for i, node_no in enumerate(sorted(tree, key=bin))}
    nodes = []
    for node_no, mllib_id in mllib_ids.items():
        *stats, rule = tree[node_no]
        split_fields = -1, -1, -1, -1, []
        if rule:
            slot, left = rule
            children = mllib_ids[2 * node_no], mllib_ids[2 * node_no + 1]
            if isinstance(left, tuple):
                split_fields = *children, slot, bins.n_categories[slot], list(left)
            else:
                split_fields = *children, slot, -1, [bins.borders[slot][left]]
        nodes.append((tree_no, mllib_id, *split_fields, *stats))
    return pa.table(list(map(list, zip(*nodes, strict=True))), schema=_NODE_SCHEMA)


def to_mllib_model(
    spark: SparkSession, trees: Iterable[Tree], weights: Sequence[float], bins: Bins
) -> GBTClassificationModel:
    """Build a model over unbinned features by writing and reloading the trees in MLlib format."""
    nodes = pa.concat_tables(
        _build_node_table(i, tree, bins) for i, tree in enumerate(trees)
    )

    def build_metadata(class_name: str, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"trees_{generate_unique_name()}",
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            header | {"timestamp": 0, "sparkVersion": spark.version} | params | extra
        )

    sizes = {"numFeatures": len(bins.borders), "numTrees": len(weights)}
    model_rows = [(build_metadata("classification.GBTClassificationModel", **sizes),)]
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    tree_rows = (
        (tree_no, tree_metadata, weight) for tree_no, weight in enumerate(weights)
    )
    with short_lived_scratch(spark):
        folder = scoped_scratch_dir(spark, "trees")
        create_local_df(spark, model_rows, "value string").coalesce(1).write.text(
            f"{folder}/metadata"
        )
        trees_df = create_local_df(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        trees_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        nodes_df = spark.createDataFrame(nodes).selectExpr(
            "tree_no AS treeID", _NODE_DATA_SQL
        )
        nodes_df.write.parquet(f"{folder}/data")
        return GBTClassificationModel.load(folder)
