"""Mixing sources to target weights by hierarchical budgeting. Built-in functions only.

A token budget flows down a tree of domains, languages and sources. Siblings share their parent's
budget by weight, and what one of them cannot supply goes to the others. A shortage reaches a parent
only when its whole subtree is used up. Each leaf then reads its documents epoch after epoch, each
epoch in its own seeded order, until its budget is spent.

Only token counts are shuffled. They yield one cut-off per leaf, against which every document is
tested where it lies, so a source that holds most of the corpus crowds no task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from swipesift.llm.documents import (
    DOCUMENT_KEY,
    WORD,
    select_keyed_texts,
    row_as_struct,
)
from swipesift.operators.lookup import Lookup, attach, join_null_safe
from swipesift.operators.ordering import preceding_rows_window, add_running_sums
from swipesift.sources.scratch import materialize, short_lived_scratch

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """The target of a mix.

    ``domains`` lists the sources of each domain; any other source belongs to ``default_domain``.
    ``weights`` holds, for any of ``LEVELS``, the weights of names relative to their siblings. An
    unlisted or null name weighs 1, and a weight of 0 leaves a subtree out. The budget is
    ``n_tokens``, or else ``corpus_share`` of the corpus, and no leaf is read more than
    ``max_epochs`` times even if the budget is then not met.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    default_domain: str = "web"
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    n_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(f"weights are for {LEVELS}, not for {sorted(unknown)}")
        if any(
            weight < 0 for named in self.weights.values() for weight in named.values()
        ):
            raise ValueError("weights cannot be negative")

    def domain(self) -> Column:
        listed = {
            source: name for name, sources in self.domains.items() for source in sources
        }
        return _look_up(listed, "source", self.default_domain)

    def weight(self, level: str) -> Column:
        return _look_up(self.weights.get(level, {}), level, 1.0)


def _look_up(values: Mapping[str, object], key: str, default: object) -> Column:
    if not values:
        return lit(default)
    entries = create_map(*(lit(item) for entry in values.items() for item in entry))
    return coalesce(try_element_at(entries, col(key)), lit(default))


def _allocate_child_budgets(children: DataFrame, path: Sequence[str]) -> DataFrame:
    """Water-filling: each child gets one common multiple of its weight, or else all it has.

    Children run dry in the order of capacity per weight. Each proposes the multiple that holds if
    exactly those before it do, and the true one is the greatest proposal.
    """
    *parent, name = path
    before = preceding_rows_window(parent, [col("capacity") / col("weight"), name])
    siblings = before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = Window.partitionBy(*parent).orderBy(
        desc(col("capacity") / col("weight")), desc(name)
    )
    unspent = col("budget") - coalesce(F.sum("capacity").over(before), lit(0))
    proposed = children.withColumn("multiple", unspent / F.sum("weight").over(rest))
    share = least("capacity", col("weight") * F.max("multiple").over(siblings))
    return proposed.withColumn("budget", share)


def compute_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """The ``budget`` of each leaf, given the leaves with their ``n_available`` tokens."""
    total = mixture.n_tokens
    if total is None:
        total = (
            leaves.agg(F.sum("n_available")).first()[0] or 0
        ) * mixture.corpus_share
    wanted = leaves.filter(least(*map(mixture.weight, LEVELS)) > 0)
    shared = None
    for depth, level in enumerate(LEVELS):
        parent, path = LEVELS[:depth], LEVELS[: depth + 1]
        nodes = wanted.groupBy(*path).agg(F.sum("n_available").alias("n_available"))
        if shared is None:
            nodes = nodes.withColumn("budget", lit(float(total)))
        else:
            nodes = join_null_safe(
                nodes, shared.select(*parent, "budget"), parent, "inner"
            )
        capacity = col("n_available") * float(mixture.max_epochs)
        children = nodes.withColumns(
            {"capacity": capacity, "weight": mixture.weight(level)}
        )
        shared = _allocate_child_budgets(children, path)
    return shared.select(
        *LEVELS, "n_available", F.round("budget").cast("long").alias("budget")
    )


def _sampling_order(mixture: Mixture) -> Column:
    """A document's place in the order of its leaf's last, unfinished epoch."""
    return xxhash64(lit(mixture.seed), "n_full_epochs", *DOCUMENT_KEY)


def _build_sampling_plan(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Each leaf's ``n_full_epochs``, and the ``last_turn`` that is read of the epoch after them."""
    counts = materialize(sized.select(*LEVELS, *DOCUMENT_KEY, "n_tokens"))
    leaves = materialize(
        counts.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("n_available"))
    )
    epochs = Lookup.compute(
        compute_leaf_budgets(leaves, mixture).selectExpr(
            *LEVELS,
            "budget div n_available AS n_full_epochs",
            "budget % n_available AS remainder",
        ),
        *LEVELS,
    )
    turns = (
        attach(counts, epochs, how="inner", spread_by=DOCUMENT_KEY)
        .filter("remainder > 0")
        .groupBy(*LEVELS, "remainder", _sampling_order(mixture).alias("turn"))
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cuts = (
        add_running_sums(turns, LEVELS, ["turn"], ["n_tokens"])
        .filter("n_tokens_before < remainder")
        .groupBy(*LEVELS)
        .agg(F.max("turn").alias("last_turn"))
    )
    return join_null_safe(epochs.table.drop("remainder"), cuts, LEVELS, "left")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """One row per reading of a document, with its ``domain``, ``epoch`` (from 0) and ``n_tokens``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Tokens are the words between white
    space. Documents are taken whole, however long, so a leaf ends with the one that reaches its
    budget; repeats of one row all count and are taken or left together. A null or blank text has
    no tokens and is never taken. A null language or source is a name like any other, and so is a
    null id. Other columns pass through, unless they are named like the three added ones.
    """
    named = select_keyed_texts(
        docs, row_as_struct(), *(col(name).cast("string") for name in LEVELS[1:])
    )
    n_tokens = regexp_count("text", lit(WORD)).cast("long")
    sized = (
        named.filter(col("text").rlike(WORD))
        .withColumns({"domain": mixture.domain(), "n_tokens": n_tokens})
        .drop("text")
    )
    with short_lived_scratch(docs.sparkSession) as keep:
        plan = Lookup.measure(keep(_build_sampling_plan(sized, mixture)), *LEVELS)

    once_more = when(_sampling_order(mixture) <= col("last_turn"), 1).otherwise(0)
    readings = (
        attach(sized, plan, how="inner", spread_by=DOCUMENT_KEY)
        .withColumn("n_readings", (col("n_full_epochs") + once_more).cast("int"))
        .filter("n_readings > 0")
        .withColumn("epoch", explode(sequence(lit(0), col("n_readings") - 1)))
    )
    row = col("row")
    for name in ("domain", "epoch", "n_tokens"):
        row = row.withField(name, col(name))
    return readings.select(row.alias("row")).select("row.*")
