"""Sample a corpus to match target mixture weights for domains, languages and sources.

Uses only DataFrame operations, and shuffles only token counts to select the sample.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.constants import look_up
from cutover.functions.joins import hint_if_small, splittable_join, union_all
from cutover.functions.ordering import add_row_number
from cutover.llm.expressions import word_count
from cutover.storage.scratch import as_table

# Nodes that match on these columns form an equivalence class: budgets differ by at most one token.
_EQUIVALENCE_KEY = ("parent", "weight", "capacity")
# The error from rounding to whole documents is carried over within groups of about this many leaves.
LEAVES_PER_GROUP = 500


@dataclass(frozen=True)
class MixtureConfig:
    """Token budget and hierarchical sampling weights for a data mixture.

    ``weights`` maps the columns that form the tree, from the top down, to weights for their values.
    Weights are relative to the siblings present in the data; zero excludes the whole branch.
    Unlisted and null values get ``default_weight``. The budget is ``n_tokens`` if set, otherwise
    ``share`` times the corpus token count. Each document is sampled at most ``max_epochs`` times.
    With ``round_up``, every leaf gets at least its budget, which oversamples small leaves.
    """

    weights: Mapping[str, Mapping[str, float]]
    n_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0
    round_up: bool = False

    def __post_init__(self):
        explicit_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        numeric_values = [
            *explicit_weights,
            self.default_weight,
            self.share,
            self.n_tokens or 0,
        ]
        if not self.weights or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")
        if not all(0 <= value < float("inf") for value in numeric_values):
            raise ValueError("weights and budget must be finite and not negative")

    def weight(self, depth: int) -> Column:
        """Return the weight of the ``path`` element at the 1-based ``depth``."""
        level_weights = list(self.weights.values())[depth - 1]
        explicit_weight = look_up(
            F.col("path")[depth - 1], dict(level_weights), "double"
        )
        return F.coalesce(explicit_weight, F.lit(float(self.default_weight)))


def mix(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return the sampled rows of ``docs``, once per 0-based ``epoch`` in which they are sampled.

    Each leaf of the tree gets its budget from ``allocate_leaf_budgets``. Its documents are taken
    epoch by epoch, in a per-epoch order determined by the seed and ``doc_id``, stopping just before
    or after the document that fills the budget. Any surplus or shortfall is carried over to sibling
    leaves, so the budget holds however small the leaves are. The result does not depend on
    partitioning. ``n_tokens`` gives each row's token count and defaults to its word count.

    Null in a tree column is treated as a regular value. Null and empty texts, and null or negative
    counts, use no budget and are sampled like other rows, unless their leaf has no tokens at all.
    Texts are never truncated. Within a leaf, rows with the same id (including null) are sampled
    together. All columns pass through, but an existing ``epoch`` column is overwritten. Empty input
    gives empty output.
    """
    token_count = F.greatest(
        word_count() if n_tokens is None else n_tokens, F.lit(0)
    ).cast("bigint")
    docs_with_path = docs.select(
        F.struct("*").alias("row"),
        F.array(*(F.col(level).cast("string") for level in config.weights)).alias(
            "path"
        ),
        "doc_id",
        token_count.alias("n_tokens"),
    )
    token_counts = as_table(docs_with_path.drop("row"), "token-counts")
    sample_hash = F.xxhash64(F.lit(config.seed), "n_epochs", "doc_id")
    quotas = hint_if_small(
        as_table(_compute_sampling_quotas(token_counts, config, sample_hash), "quotas")
    )
    in_partial_epoch = (sample_hash < F.col("last_draw")) | (
        (sample_hash == F.col("last_draw")) & F.col("takes_last")
    )
    n_repeats = F.col("n_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    epochs = F.when(n_repeats > 0, F.sequence(F.lit(0), n_repeats - 1))
    return (
        splittable_join(docs_with_path, quotas, ["path"])
        .select("row", F.explode(epochs).alias("epoch"))
        .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
    )


def allocate_leaf_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``(path, n_docs, supply, budget)`` for each leaf, given ``(path, n_tokens)`` rows.

    A node's budget is capped at the total capacity of its leaves. A leaf's shortfall is
    redistributed to its siblings first, and only the remainder to the siblings of its ancestors.
    """
    depths = range(1, len(config.weights) + 1)
    is_included = F.least(F.lit(1.0), *map(config.weight, depths)) > 0
    available_tokens = F.sum("n_tokens")
    leaf_stats = token_counts.groupBy("path").agg(
        F.count("*").alias("n_docs"),
        available_tokens.alias("supply"),
        F.when(is_included, available_tokens * config.max_epochs)
        .otherwise(0)
        .alias("capacity"),
    )
    leaves = as_table(leaf_stats, "leaves")
    corpus_tokens = leaves.agg(F.sum("supply")).first()[0] or 0
    total_budget = (
        round(config.share * corpus_tokens)
        if config.n_tokens is None
        else config.n_tokens
    )

    nodes = union_all(
        leaves.filter(F.col("capacity") > 0)
        .groupBy(F.slice("path", 1, depth).alias("path"))
        .agg(F.sum("capacity").alias("capacity"))
        .withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": config.weight(depth)}
        )
        for depth in depths
    )
    nodes = as_table(
        add_row_number(nodes, _EQUIVALENCE_KEY, ["path"], "equal_no"), "tree"
    )
    remainder = F.col("budget") % F.col("n_equals")
    node_budget = F.expr("budget DIV n_equals") + (F.col("equal_no") <= remainder).cast(
        "bigint"
    )

    budgets = None
    for depth in depths:
        level_nodes = nodes.filter(F.size("path") == depth)
        equivalence_classes = level_nodes.groupBy(*_EQUIVALENCE_KEY).agg(
            F.count("*").alias("n_equals")
        )
        if budgets is None:
            equivalence_classes = equivalence_classes.withColumn(
                "budget", F.lit(total_budget)
            )
        else:
            equivalence_classes = equivalence_classes.join(
                budgets.withColumnRenamed("path", "parent"), "parent"
            )
        allocations = splittable_join(
            level_nodes, _shared_out(equivalence_classes), _EQUIVALENCE_KEY
        )
        budgets = allocations.select("path", node_budget.alias("budget"))
    return leaves.join(budgets, "path", "left").drop("capacity").fillna({"budget": 0})


def _shared_out(equals: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` across its equivalence classes by weight, capped at capacity.

    This is weighted water-filling: children saturate in order of capacity / weight. Assuming each
    prefix of that order is saturated gives a candidate tokens-per-weight rate for the rest, and
    the true rate is the maximum.

    The windows hold one row per class. Capacities that sum to N have fewer than sqrt(2N) distinct
    values per configured weight, however many children a parent has.
    """
    capacity = F.col("capacity") * F.col("n_equals")
    weight = F.col("weight") * F.col("n_equals")
    saturation_order = [
        F.col("capacity") / F.col("weight"),
        F.col("weight"),
        F.col("capacity"),
    ]
    siblings = Window.partitionBy("parent")
    asc_window = siblings.orderBy(*saturation_order)
    desc_window = siblings.orderBy(*map(F.desc, saturation_order))
    remaining_budget = F.col("budget") - F.sum(capacity).over(asc_window) + capacity
    exact_budget = F.least(capacity, weight * F.max("rate").over(siblings))
    # Round the running total so that the integer budgets sum to the parent's budget.
    cumulative_budget = F.round(F.sum("exact").over(asc_window)).cast("bigint")
    rounded_budget = F.col("reached") - F.lag("reached", default=0).over(asc_window)
    return (
        equals.withColumn("rate", remaining_budget / F.sum(weight).over(desc_window))
        .withColumn("exact", exact_budget)
        .withColumn("reached", cumulative_budget)
        .select(
            *_EQUIVALENCE_KEY,
            "n_equals",
            F.least(capacity, rounded_budget).alias("budget"),
        )
    )


def _compute_sampling_quotas(
    token_counts: DataFrame, config: MixtureConfig, sample_hash: Column
) -> DataFrame:
    """Return each leaf's full ``n_epochs`` and the cutoff hash (``last_draw``) of its partial epoch.

    To avoid sorting a leaf, its ``n`` documents are aggregated into about ``sqrt(n)`` hash ranges.
    Only the range in which the budget is exhausted is examined document by document.
    """
    budgets = allocate_leaf_budgets(token_counts, config).filter(F.col("budget") > 0)
    leaves = budgets.select(
        "path",
        F.expr("CAST(budget DIV supply AS INT)").alias("n_epochs"),
        (F.col("budget") % F.col("supply")).alias("lacking"),
        (63 - F.floor(F.log2("n_docs") / 2)).cast("int").alias("low_bits"),
    )
    leaves = as_table(leaves, "budgets")
    hash_range = F.call_function("shiftright", sample_hash, F.col("low_bits"))

    def find_cutoff(df: DataFrame, step: Column) -> DataFrame:
        """Find the ``step`` that exhausts each leaf's budget, with the budget left before it as ``lacking``."""
        step_totals = df.groupBy(*leaves.columns, step.alias("step")).agg(
            F.sum("n_tokens").alias("n")
        )
        tokens_before = F.sum("n").over(
            Window.partitionBy("path").orderBy("step")
        ) - F.col("n")
        remaining = step_totals.withColumn("lacking", F.col("lacking") - tokens_before)
        return remaining.filter(F.col("lacking").between(1, F.col("n")))

    cutoff_ranges = find_cutoff(
        splittable_join(token_counts, hint_if_small(leaves), ["path"]), hash_range
    )
    cutoff_ranges = hint_if_small(
        as_table(cutoff_ranges.drop("n").withColumnRenamed("step", "range"), "ranges")
    )
    docs_in_range = splittable_join(token_counts, cutoff_ranges, ["path"]).filter(
        hash_range == F.col("range")
    )
    cutoffs = find_cutoff(docs_in_range, sample_hash).withColumnRenamed(
        "step", "last_draw"
    )
    rounded_cutoffs = _round_quotas(
        cutoffs, config, n_lots=leaves.count() // LEAVES_PER_GROUP + 1
    )
    return leaves.select("path", "n_epochs").join(rounded_cutoffs, "path", "left")


def _round_quotas(cutoffs: DataFrame, config: MixtureConfig, n_lots: int) -> DataFrame:
    """Decide whether each leaf includes its cutoff document (``takes_last``).

    The document has ``n`` tokens, of which ``lacking`` fit in the budget. Leaves are hashed into
    ``n_lots`` groups. Each group processes its leaves parent by parent, longest document first, and
    includes a document when the accumulated token deficit reaches a threshold fraction of its size.
    Thresholds are spread evenly across the groups so that their rounding errors cancel out.
    """
    if config.round_up:
        return cutoffs.select("path", "last_draw", F.lit(True).alias("takes_last"))
    path_hash = F.xxhash64(F.lit(config.seed), "path")
    leaf = F.struct(
        F.slice("path", 1, len(config.weights) - 1).alias("parent"),
        *("n", path_hash.alias("chance"), "path", "lacking", "last_draw"),
    )

    def make_state(deficit: Column, decisions: Column) -> Column:
        return F.struct(deficit.alias("owed"), decisions.alias("taken"))

    def update_state(acc: Column, current_leaf: Column) -> Column:
        deficit = acc["owed"] + current_leaf["lacking"]
        include = deficit >= current_leaf["n"] * (F.col("lot") + 0.5) / n_lots
        return make_state(
            deficit - current_leaf["n"] * include.cast("int"),
            F.concat(acc["taken"], F.array(include)),
        )

    initial_state = make_state(
        F.lit(0).cast("bigint"), F.array().cast("array<boolean>")
    )
    leaf_decisions = F.arrays_zip(
        "leaves", F.aggregate("leaves", initial_state, update_state)["taken"]
    )
    return (
        cutoffs.groupBy(F.pmod(path_hash, F.lit(n_lots)).alias("lot"))
        .agg(F.sort_array(F.collect_list(leaf), asc=False).alias("leaves"))
        .select(F.inline(leaf_decisions).alias("leaf", "takes_last"))
        .select("leaf.path", "leaf.last_draw", "takes_last")
    )
