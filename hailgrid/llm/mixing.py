"""Mix sources to target weights with hierarchical token budgets, using built-in Spark functions.

Each tree level corresponds to a column, such as domain, language or source. A node's budget is
split among its children by weight. A child's shortfall is redistributed to its siblings first,
and only the remaining shortfall is redistributed to its parent's siblings.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hailgrid.functions.columns import sum_columns
from hailgrid.llm.documents import WORD_PATTERN, sanitized_text, deduplicate_rows
from hailgrid.operators.skew import broadcast_if_small, join_skewed
from hailgrid.session import stored

# Split each epoch into 2**12 ordered slices so that no single task sums an entire large source.
_SLICE_BITS = 12
_SLICE = ["path", "epoch", "slice"]

# Sum weights as decimals so that token budgets do not depend on the order of addition.
_WEIGHT_TYPE = "decimal(24, 12)"


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a data mixture.

    `weights` maps each level's column, from the root down, to the weight of each value relative
    to its siblings. Unlisted values and nulls get `default_weight`. The budget is `tokens` if set,
    otherwise the fraction `share` of the tokens in all documents with a positive weight.
    Each document is sampled at most `max_epochs` times.
    """

    weights: Mapping[str, Mapping[str, float]]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = chain.from_iterable(level.values() for level in self.weights.values())
        values = (*weights, self.default_weight, self.share, self.tokens or 0)
        if not all(0 <= value < float("inf") for value in values):
            raise ValueError("weights and budgets must be finite and not negative")
        if not self.weights or self.max_epochs < 1:
            raise ValueError("a mixture needs at least one level and one epoch")

    def weight_at(self, depth: int) -> Column:
        """Look up the weight of the `path` column's element at the given 1-based depth."""
        level_weights = list(self.weights.values())[depth - 1]
        weight_map = map_from_arrays(
            lit(list(level_weights)).cast("array<string>"),
            lit([float(weight) for weight in level_weights.values()]).cast(
                "array<double>"
            ),
        )
        weight = coalesce(
            weight_map[element_at("path", depth)], lit(self.default_weight)
        )
        return weight.cast(_WEIGHT_TYPE)


def word_count() -> Column:
    """Count words in `text`, split on ASCII whitespace, as a tokenizer-free token count."""
    return regexp_count(sanitized_text(), lit(WORD_PATTERN))


def draw(
    docs: DataFrame, mixture: Mixture, n_tokens: Column | None = None
) -> DataFrame:
    """Sample documents up to each leaf's token budget. `n_tokens` defaults to `word_count`.

    A leaf's stream repeats its documents once per epoch, with a separate seeded order for each.
    Every document that starts within the leaf's budget is included in full, so the budget is
    exceeded by less than one document, and a larger budget selects a superset of a smaller one.

    Returns one row per sampled document and epoch: `doc_id`, `path` (its value at each level),
    `epoch` (0-based), `n_tokens`, `token_offset` in the leaf's stream, and the leaf's `budget`.
    Null is a valid path value. Rows with a null id or no tokens are never sampled, duplicate rows
    count once, and empty input returns no rows.
    """
    path = array(*(col(level).cast("string") for level in mixture.weights))
    size = (word_count() if n_tokens is None else n_tokens).cast("bigint")
    doc_id = col("doc_id").cast("bigint")
    doc_sizes = stored(
        docs.select(doc_id, path.alias("path"), size.alias("n_tokens")).distinct()
    )
    eligible_docs = doc_sizes.filter("doc_id IS NOT NULL AND n_tokens > 0")
    leaf_totals = stored(
        eligible_docs.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
    )
    leaf_budgets = stored(
        allocate_leaf_budgets(leaf_totals, mixture).filter("budget > 0")
    )

    epochs = sequence(lit(0), expr("CAST((budget - 1) DIV supply AS int)"))
    doc_epochs = stored(
        join_skewed(eligible_docs, leaf_budgets, ["path"])
        .withColumn("epoch", explode(epochs))
        .withColumn("place", xxhash64(lit(mixture.seed), "epoch", "doc_id"))
        .withColumn("slice", shiftright("place", 64 - _SLICE_BITS))
    )
    window = Window.partitionBy(*_SLICE).orderBy("place", "doc_id", "n_tokens")
    offset = expr("epoch * supply + slice_offset") + _exclusive_running_sum(
        "n_tokens", window
    )
    return (
        doc_epochs.join(_compute_slice_offsets(doc_epochs), _SLICE)
        .select(
            "doc_id",
            "path",
            "epoch",
            "n_tokens",
            offset.alias("token_offset"),
            "budget",
        )
        .filter("token_offset < budget")
    )


def select_sampled_documents(docs: DataFrame, sampled: DataFrame) -> DataFrame:
    """Return each document, with all its columns, once per epoch in which `draw` sampled it."""
    epochs = sampled.groupBy("doc_id").agg(collect_set("epoch").alias("epochs"))
    packed = deduplicate_rows(docs).select("doc_id", struct("*").alias("document"))
    joined = packed.join(broadcast_if_small(epochs), "doc_id")
    return joined.select("document", explode("epochs")).select("document.*")


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate a `budget` to each leaf, given its `path` and available tokens (`supply`).

    Zero-weight leaves are dropped. Budgets are integers that sum to the mixture's budget, or to
    the total capacity if that is smaller.
    """
    depths = range(1, len(mixture.weights) + 1)
    for depth in depths:
        leaves = leaves.filter(mixture.weight_at(depth) > 0)
    budgets = None
    for depth in depths:
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .withColumn("parent", F.slice("path", 1, depth - 1))
        )
        if budgets is not None:
            parents = budgets.select(
                col("path").alias("parent"), col("budget").alias("total")
            )
            nodes = nodes.join(parents, "parent")
        elif mixture.tokens is not None:
            nodes = nodes.withColumn("total", lit(mixture.tokens))
        else:
            supply = F.sum("supply").over(Window.partitionBy("parent"))
            nodes = nodes.withColumn(
                "total", F.round(supply * mixture.share).cast("bigint")
            )
        budgets = _allocate_by_weight(
            nodes, mixture.weight_at(depth), col("supply") * mixture.max_epochs
        )
    return budgets


def _compute_slice_offsets(doc_epochs: DataFrame) -> DataFrame:
    """Compute each slice's token offset in its epoch, using prefix sums across and within bands."""
    keys = ["path", "epoch", "band"]
    banded = doc_epochs.withColumn("band", shiftright("slice", _SLICE_BITS // 2))
    epoch_window = Window.partitionBy("path", "epoch").orderBy("band")
    band_window = Window.partitionBy(*keys).orderBy("slice")
    bands = banded.groupBy(*keys).agg(*sum_columns("n_tokens"))
    band_offsets = bands.select(
        *keys, _exclusive_running_sum("n_tokens", epoch_window).alias("band_offset")
    )
    slices = (
        banded.groupBy(*keys, "slice")
        .agg(*sum_columns("n_tokens"))
        .join(band_offsets, keys)
    )
    offset = col("band_offset") + _exclusive_running_sum("n_tokens", band_window)
    return slices.select(*_SLICE, offset.alias("slice_offset"))


def _allocate_by_weight(
    nodes: DataFrame, weight: Column, capacity: Column
) -> DataFrame:
    """Split each `parent`'s `total` among its children by weight, capping each at its capacity.

    Sorting by capacity per unit weight puts the capped children first. They are allocated their
    full capacity, and the others split the remainder. Rounding running sums keeps the total exact.
    """
    parent_window = Window.partitionBy("parent")
    fill_window = parent_window.orderBy(
        col("capacity").cast("double") / col("weight"), "path"
    )
    nodes = nodes.withColumns({"weight": weight, "capacity": capacity})
    fair_share = _weighted_share(
        col("total") - _exclusive_running_sum("capacity", fill_window),
        col("weight"),
        F.sum("weight").over(parent_window)
        - _exclusive_running_sum("weight", fill_window),
    )
    nodes = nodes.withColumn("is_short", col("capacity") <= fair_share)
    nodes = nodes.withColumn("claim", when(col("is_short"), 0).otherwise(col("weight")))
    remaining = col("total") - F.sum(expr("if(is_short, capacity, 0)")).over(
        parent_window
    )
    prefix_sum = _exclusive_running_sum("claim", fill_window)
    weight_sum = F.sum("claim").over(parent_window)
    start, end = (
        F.round(_weighted_share(remaining, w, weight_sum))
        for w in (prefix_sum, prefix_sum + col("claim"))
    )
    allocation = when(~col("is_short"), (end - start).cast("bigint"))
    return nodes.select("path", "supply", least("capacity", allocation).alias("budget"))


def _weighted_share(tokens: Column, weight: Column, total_weight: Column) -> Column:
    return try_divide(tokens * weight.cast("double"), total_weight.cast("double"))


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )
