"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998) in pure Spark SQL.

All documents in a source have the same expected number of copies, which is rarely an integer. Rounding them
independently would let the source total drift. Instead, documents are paired, and their fractional mass (in words) is
randomly transferred until one of the two has an integer count. This preserves both each document's expected value and
the source total.

One document always remains unresolved, and it tends to be a long one. Documents are therefore rounded in size *tiers*,
longest first, and later tiers compensate for the rounding error of each tier's last document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from citytide.llm.tables import select_id_and_text, write_staging_table
from citytide.llm.words import WORD_PATTERN
from citytide.operators.joins import null_safe_join
from citytide.operators.ordering import cumulative_sum, number_rows

# Tier boundaries, as multiples of the source's mean document size.
_TIER_LIMITS = (1.0, 0.4)


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    return numbered.select(
        "source",
        lit(list(cycle))[((col("number") - 1) % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target``: its weight times a shared scale factor, limited to its ``cap``.

    Sources reach their caps in order of cap per unit weight. Capping only the sources before a given one and splitting
    the remaining budget by weight never overestimates the scale, and is exact for the first uncapped source. The scale
    is therefore the maximum of these candidates, which takes a single pass instead of one per capped source.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    sources = sources.withColumn("cap", col("source_size") * max_copies)
    scale = 0.0
    if total_weight:
        order = [expr("cap / weight"), "source"]
        ranked = cumulative_sum(sources.filter("weight > 0"), order, col("cap"), "caps")
        ranked = cumulative_sum(ranked, order, col("weight"), "weights")
        scales = (total_words * budget_share - expr("caps - cap")) / (
            total_weight - expr("weights - weight")
        )
        scale = ranked.agg(F.max(scales)).first()[0]
    return sources.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * scale)
    )


def _pivotal_sampling_step(state: Column, candidate: Column, uniform: Column) -> Column:
    """Transfer ``mass`` between the unresolved ``pivot`` and ``candidate`` until one is rounded up or down."""
    pivot = state["pivot"]
    total = pivot["mass"] + candidate["mass"]
    max_mass = least(pivot["size"], total)
    min_mass = total - least(candidate["size"], total)

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        rounded_up = struct(
            donor.withField("mass", total - recipient["size"]).alias("pivot"),
            concat(state["chosen"], array(recipient["doc_id"])).alias("chosen"),
        )
        rounded_down = struct(
            recipient.withField("mass", total).alias("pivot"),
            state["chosen"].alias("chosen"),
        )
        return when(total >= recipient["size"], rounded_up).otherwise(rounded_down)

    pivot_receives = uniform * (max_mass - min_mass) < pivot["mass"] - min_mass
    return when(pivot_receives, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2**53


def _run_pivotal_sampling(
    fractions: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the documents rounded up at each level of a per-source reduction tree, and each root's ``pivot``.

    Each ``node`` resolves all but one of its documents and passes the remaining one to its parent.
    """
    selected = []
    while True:

        def merge(acc: Column, candidate: Column) -> Column:
            return _pivotal_sampling_step(
                acc,
                candidate,
                _hash_uniform(lit(seed), lit(len(selected)), candidate["doc_id"]),
            )

        candidates = sort_array(
            collect_list(struct("size", "doc_id", "mass")), asc=False
        )
        initial_state = expr(
            "struct(entrants[0] AS pivot, CAST(array() AS array<bigint>) AS chosen)"
        )
        final_state = aggregate(
            expr("slice(entrants, 2, size(entrants))"), initial_state, merge
        )
        nodes = fractions.groupBy("source", "node").agg(candidates.alias("entrants"))
        nodes = write_staging_table(
            nodes.select("source", "node", final_state.alias("outcome")),
            "rounding-level",
        )
        selected.append(
            nodes.select("source", explode("outcome.chosen").alias("doc_id"))
        )
        if num_nodes <= 1:
            return selected, nodes.select("source", "outcome.pivot")
        fractions = nodes.selectExpr(
            "source", f"node DIV {fan_in} AS node", "outcome.pivot.*"
        )
        num_nodes = math.ceil(num_nodes / fan_in)


def _resolve_root_pivots(roots: DataFrame, seed: int) -> DataFrame:
    """Round each source's ``pivot`` up (``is_filled``) or down, and adjust the later tiers' ``fraction`` to compensate.

    ``room`` is the word count of the later tiers. If they can compensate for either outcome, the pivot is rounded up
    with its inclusion probability. Otherwise the outcome closer to the target is used, which for the last tier is
    ordinary rounding.
    """
    size = col("pivot.size")
    mass = col("pivot.mass")
    capacity = col("room")
    remaining = col("fraction") * capacity + mass
    error_up, error_down = (
        greatest(-words, words - capacity, lit(0))
        for words in (remaining - size, remaining)
    )
    is_sampled = _hash_uniform(lit(seed), "source", "pivot.doc_id") * size < mass
    round_up = when(error_up == error_down, is_sampled).otherwise(error_up < error_down)
    fraction = least(
        greatest(try_divide(remaining - size * round_up.cast("int"), capacity), lit(0)),
        lit(1),
    )
    has_pivot = isnotnull("pivot")
    return roots.select(
        "source",
        "pivot.doc_id",
        (has_pivot & round_up).alias("is_filled"),
        when(has_pivot, fraction).otherwise(col("fraction")).alias("fraction"),
    )


def _select_rounded_up_docs(candidates: DataFrame, fan_in: int, seed: int) -> DataFrame:
    """Return the ``source`` and ``doc_id`` of documents whose ``fraction`` is rounded up to an extra copy."""
    tier_ids = range(len(_TIER_LIMITS) + 1)
    tiers = candidates.groupBy("source").agg(
        F.max("fraction").alias("fraction"),
        array(
            *(expr(f"ceil(count_if(tier = {tier}) / {fan_in})") for tier in tier_ids)
        ).alias("leaves"),
        array(*(expr(f"sum(if(tier > {tier}, size, 0))") for tier in tier_ids)).alias(
            "room"
        ),
    )
    tiers = source_state = write_staging_table(tiers, "source-tiers")
    selected = []
    for tier, max_leaves in enumerate(
        tiers.agg(*(F.max(col("leaves")[tier]) for tier in tier_ids)).first()
    ):
        sources = tiers.selectExpr(
            "source", f"leaves[{tier}] AS leaves", f"room[{tier}] AS room"
        )
        sources = null_safe_join(
            sources, source_state.select("source", "fraction"), ["source"]
        )
        tier_docs = null_safe_join(
            candidates.filter(f"tier = {tier}").drop("fraction"), sources, ["source"]
        )
        fractions = tier_docs.selectExpr(
            "source",
            f"pmod(xxhash64({seed}, doc_id), leaves) AS node",
            "size",
            "doc_id",
            "fraction * size AS mass",
        )
        rounded_up, pivots = _run_pivotal_sampling(
            fractions, max_leaves or 1, fan_in, seed
        )
        source_state = write_staging_table(
            _resolve_root_pivots(
                null_safe_join(sources, pivots, ["source"], "left"), seed
            ),
            "settled-tier",
        )
        selected += [
            *rounded_up,
            source_state.filter("is_filled").select("source", "doc_id"),
        ]
    return reduce(DataFrame.union, selected)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute an integer number of ``copies`` per document so that each ``source`` gets its target share of words.

    The word budget is ``budget_share`` times the corpus word count, allocated by each source's integer ``weight`` in
    ``weights``; unlisted sources get nothing. Each ``target`` is capped at ``max_copies`` times ``source_size``, and
    the excess is redistributed by weight. Returns one row per document with ``copies``, ``target``, ``source_size``,
    its word count (``size``) and its sampled word count (``taken``). A source deviates from its target by at most half
    a document, which is a short one unless a long document outweighs all shorter tiers combined. The result is
    deterministic given the rows and ``seed``. Each tree node aggregates about ``fan_in`` documents, regardless of
    source size.

    A null source is treated like any other source. A text that is null or has no words gets size 0 and no copies. Rows
    with the same ``doc_id`` (including null) and source count as one document, with their sizes summed. Other columns
    are ignored, and empty input gives an empty result.
    """
    if fan_in < 2:
        raise ValueError("at least two documents must meet in a node of the tree")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    doc_sizes = (
        select_id_and_text(docs, "source")
        .groupBy("doc_id", "source")
        .agg(F.sum(word_count).alias("size"))
    )
    doc_sizes = write_staging_table(doc_sizes, "document-sizes")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("bigint")).alias("weight")
    )
    sources = null_safe_join(sources, weights, ["source"], "left").withColumn(
        "weight", expr("greatest(weight, 0)")
    )
    sources = write_staging_table(
        _with_targets(
            write_staging_table(sources, "source-sizes"), budget_share, max_copies
        ),
        "source-targets",
    )

    expected = null_safe_join(doc_sizes, sources, ["source"]).withColumn(
        "due", expr("if(size > 0, target / source_size, 0)")
    )
    tier = sum(
        expr(f"int(size <= source_size / documents * {limit}D)")
        for limit in _TIER_LIMITS
    )
    candidates = expected.select(
        "source",
        "doc_id",
        "size",
        tier.alias("tier"),
        expr("due - floor(due) AS fraction"),
    )
    rounded_up = _select_rounded_up_docs(
        candidates.filter("fraction > 0"), fan_in, seed
    )
    return (
        null_safe_join(
            expected,
            rounded_up.withColumn("extra", lit(1)),
            ["doc_id", "source"],
            "left",
        )
        .withColumn("copies", expr("floor(due) + coalesce(extra, 0)"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        )
    )
