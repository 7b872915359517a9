"""Gradient-boosted trees, trained with MLlib and converted to a ``RiskModel``."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import ceil, inf, isqrt, nextafter

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.models.model import BOOSTED, TreeNode, RiskModel
from riskloom.models.vectors import (
    get_numeric_inputs,
    validate_training_rows,
    materialize_vectors,
    with_sparse_entries,
)
from riskloom.operators.quantiles import compute_cut_points
from riskloom.schemas import LABEL
from riskloom.sources.files import join_path
from riskloom.sources.scratch import Workspace, new_scratch_path, get_scratch_root

# MLlib samples maxBins squared rows to find split candidates. This is the largest value it allows,
# and adds no cost because the input features are already binned.
_MLLIB_MAX_BINS = isqrt(2**31 - 1)
# Smaller gains are floating-point noise that would vary with row order.
_MIN_GAIN = 1e-12
_INDICATOR_EDGES = (0.0,)
# A task with fewer rows takes longer to schedule than to run.
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for logistic-loss boosting with no subsampling and ``max_bins`` per feature."""

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    max_bins: int = 256
    min_leaf_rows: int = 1
    seed: int = 42


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> RiskModel:
    """Train a gradient-boosted tree classifier on the given features.

    By default MLlib derives bin edges from a sample of each partition. To be independent of
    partitioning, features are binned on exact quantiles of all rows and MLlib sees only bin indices.
    """
    spark = train_df.sparkSession
    numeric_cols = get_numeric_inputs(train_df, features)
    validate_training_rows(train_df, numeric_cols)
    if spark.sparkContext.getCheckpointDir() is None:
        # MLlib needs a checkpoint directory to truncate the lineage, which grows with every tree.
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))

    bin_edges = compute_cut_points(
        train_df, numeric_cols, settings.max_bins - 1, first=0
    )
    num_tasks = _task_count(train_df.count(), spark.sparkContext.defaultParallelism)
    if num_tasks > 1:
        # Each tree level is a full pass that is only as fast as its largest partition. Sorting
        # improves locality: adjacent rows take the same branches and update the same counters.
        binned_df = _bin_features(
            train_df.repartition(num_tasks), features, numeric_cols, bin_edges
        )
        binned_df = binned_df.sortWithinPartitions("_entries")
    else:
        binned_df = _bin_features(train_df, features, numeric_cols, bin_edges)
    with Workspace(spark, "boosting") as workspace:
        ensemble = GBTClassifier(
            labelCol=LABEL,
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            maxBins=_MLLIB_MAX_BINS,
            minInstancesPerNode=settings.min_leaf_rows,
            minInfoGain=_MIN_GAIN,
            seed=settings.seed,
        ).fit(materialize_vectors(binned_df, len(features), workspace))
    params = {name: str(value) for name, value in asdict(settings).items()}
    nodes = extract_tree_nodes(spark, ensemble, features, bin_edges)
    return RiskModel(BOOSTED, tuple(features), nodes=nodes, params=params)


def _task_count(num_rows: int, num_cores: int) -> int:
    """Return the task count: a multiple of the core count, or fewer if tasks would be too small."""
    return min(
        num_rows // _MIN_TASK_ROWS,
        num_cores * ceil(num_rows / (num_cores * _MAX_TASK_ROWS)),
    )


def _bin_features(
    train_df: DataFrame,
    features: Sequence[str],
    numeric_cols: Mapping[str, Column],
    bin_edges: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Return the label and sparse entries, binning each numeric value by the edge count below it."""
    value_cols = {f"_value_{i}": value for i, value in enumerate(numeric_cols.values())}
    bin_cols = [f"_bin_{i}" for i in range(len(value_cols))]
    splits = [
        [-inf, *(nextafter(edge, inf) for edge in bin_edges[name]), inf]
        for name in numeric_cols
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(value_cols), outputCols=bin_cols
    )
    binned_df = (
        bucketizer.transform(train_df.withColumns(value_cols))
        if value_cols
        else train_df
    )
    entries_df = with_sparse_entries(
        binned_df, features, dict(zip(numeric_cols, map(col, bin_cols)))
    )
    return entries_df.select(LABEL, "_entries")


def extract_tree_nodes(
    spark: SparkSession,
    ensemble: GBTClassificationModel,
    features: Sequence[str],
    bin_edges: Mapping[str, Sequence[float]],
) -> tuple[TreeNode, ...]:
    """Extract the nodes of an MLlib ensemble trained on bin indices from its saved node table.

    MLlib goes left at or below a threshold, and its margin is twice the weighted sum of leaves.
    """
    path = new_scratch_path(spark, "ensemble")
    ensemble.save(path)
    tree_weights = ensemble.treeWeights
    nodes = []
    for tree_no, node in spark.read.parquet(join_path(path, "data")).collect():
        if node.leftChild < 0:
            leaf_value = 2 * tree_weights[tree_no] * node.prediction
            nodes.append(TreeNode(tree_no, node.id, leaf_value=leaf_value))
        else:
            feature = features[node.split.featureIndex]
            last_left_bin = int(node.split.leftCategoriesOrThreshold[0])
            threshold = nextafter(
                bin_edges.get(feature, _INDICATOR_EDGES)[last_left_bin], inf
            )
            nodes.append(
                TreeNode(
                    tree_no,
                    node.id,
                    feature,
                    threshold,
                    node.leftChild,
                    node.rightChild,
                )
            )
    return tuple(sorted(nodes))
