"""Random forests for two classes, grown level by level on binned features.

Every feature is cut into few bins once.  The binned rows stay cached in blocks;
for each level of all trees, tasks count their rows per (node, feature, bin,
class), only these counts are shuffled, and only the best splits reach the
driver.  The result is an ordinary MLlib model.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from writerscope.functions.shipping import ship_with_tasks
from writerscope.operators.selection import value_counts
from writerscope.session import checkpoint_dir

BLOCK_ROWS = 1 << 16
#: A task holds at most so many rows, and sums of at most so many bytes for the trees of one pass.
TASK_ROWS = 4_000_000
PASS_BYTES = 1 << 27
#: A node is split only if that gains more than rounding can.
LEAST_GAIN = 1e-12
#: How often a bootstrap sample holds a row (Poisson with mean 1), as equally likely outcomes.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(9)]),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def thresholds(values: DataFrame, bins: int) -> list:
    """Per column of ``values`` the points that cut it into at most ``bins`` bins.

    Up to ``bins`` different values each get their own bin; more are shared out
    evenly, where a very frequent value counts for no more rows than an even share."""
    counts = (values.mapInPandas(value_counts(len(values.columns)), "_i int, _v double, _n long")
              .groupBy("_i", "_v").agg(F.sum("_n").alias("_n")))
    one = Window.partitionBy("_i")
    ordered = one.orderBy("_v")
    placed = (counts.select("_i", "_v", F.lead("_v").over(ordered).alias("_next"), F.count("_v").over(one).alias("_values"),
                            F.least("_n", F.sum("_n").over(one) / bins).alias("_w"))
              .select("*", (F.sum("_w").over(ordered) * bins / F.sum("_w").over(one)).alias("_upto"),
                      (F.col("_w") * bins / F.sum("_w").over(one)).alias("_share")))
    ends = (F.col("_values") <= bins) | (F.floor("_upto") > F.floor(F.col("_upto") - F.col("_share")))
    cuts = [[] for _ in values.columns]
    # At most ``bins`` numbers per column reach the driver.
    for r in placed.where(ends & (F.col("_next") < math.inf)).select("_i", (F.col("_v") + (F.col("_next") - F.col("_v")) / 2).alias("t")).collect():
        cuts[r["_i"]].append(r["t"])
    return [np.array(sorted(c)) for c in cuts]


def _binned(cuts: list):
    """Blocks of rows: labels and binned features as bytes."""
    def run(frames):
        for pdf in frames:
            x = pdf.iloc[:, 1:].to_numpy(dtype=np.float64)
            coded = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)
            yield pd.DataFrame({"n": [len(pdf)], "x": [coded.tobytes()], "y": [pdf.iloc[:, 0].to_numpy(np.uint8).tobytes()]})

    return run


def _joined(columns: int):
    """Join the blocks of a task to blocks of about ``BLOCK_ROWS`` rows, each with a number of its own."""
    def block(parts, number):
        x, y = (np.frombuffer(b"".join(p[c] for p in parts), np.uint8) for c in ("x", "y"))
        return {"number": number, "x": x.reshape(-1, columns), "y": y}

    def run(task, rows):
        parts, size, done = [], 0, 0
        for row in rows:
            parts.append(row)
            size += row["n"]
            if size >= BLOCK_ROWS:
                yield block(parts, (task, done))
                parts, size, done = [], 0, done + 1
        if parts:
            yield block(parts, (task, done))

    return run


def _new_tree() -> dict:
    """A tree of one open node.  Stats are a node's rows, their weight and the weight of class 1."""
    return {"feature": np.zeros(1, np.int64), "cut": np.full(1, 255, np.uint8), "child": np.zeros(1, np.int64),
            "gain": np.full(1, -1.0), "stats": np.zeros((1, 3)), "open": np.zeros(1, np.int64), "depth": 0}


def _reached(tree: dict, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The node that each of ``rows`` has reached; a node without children leads to itself."""
    flat, at = x.ravel(), rows * x.shape[1]
    node = np.zeros(len(at), np.int64)
    for _ in range(tree["depth"]):
        node = tree["child"][node] + (flat[at + tree["feature"][node]] > tree["cut"][node])
    return node


def _best_splits(left: np.ndarray, right: np.ndarray, least: int) -> tuple:
    """Per node (first axis) the split of greatest gain over features and bins: gain, feature, bin, stats left and right.

    Stats are rows, weight and weight of class 1.  Gain is half the fall in Gini impurity."""
    allowed = (left[..., 0] >= least) & (right[..., 0] >= least) & (left[..., 1] > 0) & (right[..., 1] > 0)
    w, s = left[:, :, -1:, 1], left[:, :, -1:, 2]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[..., 2] ** 2 / left[..., 1] + right[..., 2] ** 2 / right[..., 1] - s ** 2 / w) / w
    gain = np.where(allowed, gain, -1.0).reshape(len(left), -1)
    best, nodes = gain.argmax(axis=1), np.arange(len(left))
    feature, cut = np.divmod(best, left.shape[2])
    return gain[nodes, best], feature, cut, left[nodes, feature, cut], right[nodes, feature, cut]


def _grow(tree: dict, splits: tuple) -> None:
    """Split the open nodes that gain by it; their children are open next."""
    gain, feature, cut, left, right = splits
    good = gain > LEAST_GAIN
    parents, size = tree["open"][good], len(tree["child"])
    new = np.arange(size, size + 2 * len(parents))
    tree["feature"][parents], tree["cut"][parents], tree["gain"][parents] = feature[good], cut[good], gain[good]
    tree["child"][parents] = new[::2]
    for name, values in (("feature", np.zeros(len(new), np.int64)), ("cut", np.full(len(new), 255, np.uint8)), ("child", new),
                         ("gain", np.full(len(new), -1.0)),
                         ("stats", np.stack([left[good], right[good]], axis=1).reshape(-1, 3))):
        tree[name] = np.concatenate([tree[name], values])
    tree["open"], tree["depth"] = new, tree["depth"] + 1


def _slots(tree: dict) -> np.ndarray:
    """Per node its place among the open ones, or -1."""
    slot = np.full(len(tree["child"]), -1)
    slot[tree["open"]] = np.arange(len(tree["open"]))
    return slot


def _class_counts(trees: dict, bins: int, seed: int):
    """Per tree the rows of its bootstrap sample by (open node, drawn feature, bin, class)."""
    def run(blocks):
        blocks = list(blocks)
        for t, tree in trees.items():
            drawn, slots = tree["drawn"], _slots(tree)
            nodes, tried = drawn.shape
            counts = np.zeros((tried, nodes * bins * 2))
            for b in blocks:
                times = DRAWS[np.random.default_rng((seed, t, *b["number"])).integers(0, 1 << 16, len(b["y"]), np.uint16)]
                rows = np.flatnonzero(times)
                slot = slots[_reached(tree, b["x"], rows)]
                kept = slot >= 0
                rows, slot = rows[kept], slot[kept]
                flat, at, n = b["x"].ravel(), rows * b["x"].shape[1], times[rows].astype(float)
                place = slot * (bins * 2) + b["y"][rows].astype(np.int64)
                for j in range(tried):
                    counts[j] += np.bincount(place + 2 * flat[at + drawn[slot, j]].astype(np.int64), n, counts.shape[1])
            yield t, counts.astype(np.uint32).reshape(tried, nodes, bins, 2).swapaxes(0, 1)

    return run


def _class_splits(weights: Sequence[float], least: int):
    def stats(counts):
        negative, positive = counts[..., 0] * weights[0], counts[..., 1] * weights[1]
        return np.stack([counts.sum(axis=-1), negative + positive, positive], axis=-1)

    def run(counts):
        left = counts.cumsum(axis=2, dtype=np.float64)
        return _best_splits(stats(left), stats(left[:, :, -1:] - left), least)

    return run


def grow_forest(blocks, columns: int, bins: int, weights: Sequence[float], trees: int, depth: int, least: int, seed: int) -> list:
    """Trees on bootstrap samples; every node tries as many random features as the root of their number.

    ``weights`` are those of a row of class 0 and 1."""
    tried = math.ceil(math.sqrt(columns))
    forest = {t: _new_tree() for t in range(trees)}
    for level in range(depth):
        waiting = [t for t in forest if len(forest[t]["open"])]
        while waiting:
            some, room = {}, PASS_BYTES
            while waiting and (not some or room > 0):
                t = waiting.pop()
                order = np.random.default_rng((seed, t, level)).random((len(forest[t]["open"]), columns)).argsort(axis=1)
                some[t] = forest[t] | {"drawn": order[:, :tried], "stats": None, "gain": None}
                room -= len(order) * tried * bins * 2 * 4
            found = (blocks.mapPartitions(_class_counts(some, bins, seed)).reduceByKey(np.add)
                     .mapValues(_class_splits(weights, least)).collect())
            for t, (gain, feature, cut, left, right) in found:
                if level == 0:
                    forest[t]["stats"] = left + right
                drawn = some[t]["drawn"]
                _grow(forest[t], (gain, drawn[np.arange(len(drawn)), feature], cut, left, right))
                # Nodes of a single class stay as they are.
                _, weight, positive = forest[t]["stats"][forest[t]["open"]].T
                forest[t]["open"] = forest[t]["open"][(positive > 0) & (positive < weight)]
    return list(forest.values())


def _node_table(number: int, tree: dict, cuts: list) -> pd.DataFrame:
    """One row per node, as MLlib keeps them; the statistics of a node are the weights of its classes."""
    inner = tree["child"] != np.arange(len(tree["child"]))
    n, weight, positive = tree["stats"].T
    share = positive / weight
    at = [float(cuts[f][c]) if i else 0.0 for f, c, i in zip(tree["feature"], tree["cut"], inner)]
    return pd.DataFrame({"tree": number, "id": np.arange(len(inner)), "prediction": (share > 0.5).astype(float),
                         "impurity": 2 * share * (1 - share), "negative": weight - positive, "positive": positive,
                         "n": n.astype(np.int64), "gain": np.where(inner, 2 * tree["gain"], -1.0),
                         "left": np.where(inner, tree["child"], -1), "right": np.where(inner, tree["child"] + 1, -1),
                         "feature": np.where(inner, tree["feature"], -1), "at": at})


def _as_mllib(spark, trees: list, cuts: list, settings: RandomForestClassifier) -> RandomForestClassificationModel:
    """The trees as an MLlib model, read from a folder in MLlib's own format."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/models/{uuid.uuid4().hex}"
    about = {"timestamp": int(time.time() * 1000), "sparkVersion": spark.version}
    head = about | {"class": "org.apache.spark.ml.classification.RandomForestClassificationModel", "uid": settings.uid,
                    "paramMap": {p.name: v for p, v in settings._paramMap.items()},
                    "defaultParamMap": {p.name: v for p, v in settings._defaultParamMap.items()},
                    "numFeatures": len(cuts), "numClasses": 2, "numTrees": len(trees)}
    one = about | {"class": "org.apache.spark.ml.classification.DecisionTreeClassificationModel", "paramMap": {},
                   "defaultParamMap": {}}
    spark.createDataFrame([(json.dumps(head),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame([(i, json.dumps(one | {"uid": f"tree_{i}"}), 1.0) for i in range(len(trees))],
                          "_1 int, _2 string, _3 double").write.parquet(f"{path}/treesMetadata")
    nodes = spark.createDataFrame(pa.Table.from_pandas(pd.concat([_node_table(i, t, cuts) for i, t in enumerate(trees)]),
                                                       preserve_index=False))
    nodes = nodes.withColumns({c: F.col(c).cast("int") for c in ("tree", "id", "left", "right", "feature")})
    split = F.struct(F.col("feature").alias("featureIndex"),
                     F.when(F.col("feature") < 0, F.array().cast("array<double>")).otherwise(F.array("at"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    nodes.select(F.col("tree").alias("treeID"), F.struct(
        "id", "prediction", "impurity", F.array("negative", "positive").alias("impurityStats"), F.col("n").alias("rawCount"), "gain",
        F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split")).alias("nodeData")
    ).write.parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)


def fit_forest(rows: DataFrame, inputs: Sequence[str], settings: RandomForestClassifier) -> RandomForestClassificationModel:
    """Fit the forest that ``settings`` describes to all ``rows``.

    ``inputs`` are double columns without NULL, labels are 0 and 1, and all
    rows of a class have the same weight."""
    rows = rows.select(F.col(settings.getLabelCol()).cast("double").alias("_y"),
                       F.col(settings.getWeightCol()).cast("double").alias("_w"), *inputs)
    classes = {r["_y"]: r for r in rows.groupBy("_y").agg(F.count("*").alias("n"), F.max("_w").alias("w")).collect()}
    if not classes:
        raise ValueError("there are no rows to learn from")
    cuts = thresholds(rows.select(*inputs), settings.getMaxBins())
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(sum(r["n"] for r in classes.values()) / TASK_ROWS))
    blocks = (rows.drop("_w").repartition(tasks).mapInPandas(_binned(cuts), "n int, x binary, y binary").rdd
              .mapPartitionsWithIndex(_joined(len(cuts))).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        trees = grow_forest(blocks, len(cuts), max(map(len, cuts)) + 1,
                            [classes[c]["w"] if c in classes else 1.0 for c in (0.0, 1.0)], settings.getNumTrees(),
                            settings.getMaxDepth(), settings.getMinInstancesPerNode(), settings.getSeed())
    finally:
        blocks.unpersist()
    return _as_mllib(rows.sparkSession, trees, cuts, settings)


ship_with_tasks(__name__)
