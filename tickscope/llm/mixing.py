"""Mixing of corpus sources to target weights under a token budget.

Each source's share of all tokens is raised to a power and the results are
scaled to sum up to one. Power 1 keeps the corpus as it is, power 0 weighs all
sources alike. The power is found by bisection: the largest one at which the
mixture's entropy reaches a target, or the smallest one at which no source is
repeated more often than a limit allows.

The weights are then realised in whole passes over each source. A source is cut
into blocks by a hash of its documents, every pass goes through the blocks in
an order of its own, and the last pass ends where the budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.components import Workspace

# Blocks each source is cut into; the budget is met to within about one of them.
BLOCKS = 1024
# Halvings of the range of powers.
HALVINGS = 40


def count_words(text: Column) -> Column:
    """Runs of characters other than white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """The power, and per source its tokens and the passes that its weight needs."""

    power: float
    sources: DataFrame


def bisect_power(holds: Callable[[float], bool]) -> float:
    """The border between powers at which ``holds`` is true (low) and false (high), from the true side."""
    if holds(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def _entropy(shares: DataFrame, power: float) -> float:
    """Entropy in nats of the shares raised to the power and scaled to sum one."""
    raised = F.pow("share", F.lit(power))
    total, surprise = shares.agg(F.sum(raised), F.sum(raised * F.ln(raised))).head()
    return math.log(total) - surprise / total


def choose_mixture(totals: DataFrame, target_entropy: float | None = None, max_passes: float | None = None, budget: int | None = None) -> Mixture:
    """Weigh the sources of ``totals`` (source, tokens).

    With ``target_entropy``, a fraction of the entropy of equal weights, the
    power is the largest that reaches it. With ``max_passes`` alone, it is the
    smallest at which no source is repeated more often than that. With both, the
    repetition limit wins where they disagree. Without a ``budget`` in tokens, it is the least at which every
    source gets one whole pass, so that no document is left out.
    """
    filled = totals.where("tokens > 0")
    count, everything, least, most = filled.agg(F.count("*"), F.sum("tokens"), F.min("tokens"), F.max("tokens")).head()
    if not count:
        return Mixture(1.0, filled.withColumns({"weight": F.lit(0.0), "passes": F.lit(0.0)}))
    shares = filled.withColumn("share", F.col("tokens") / everything)
    power = 1.0 if max_passes is None or target_entropy is not None else 0.0
    if target_entropy is not None and count > 1:
        power = bisect_power(lambda p: _entropy(shares, p) >= target_entropy * math.log(count))

    def scale(p: float) -> float:
        """Tokens that a raised share of one stands for."""
        if budget is None:
            return everything * (most / everything) ** (1 - p)
        return budget / shares.agg(F.sum(F.pow("share", F.lit(p)))).head()[0]

    passes = lambda p: scale(p) * (least / everything) ** p / least
    if max_passes is not None and passes(power) > max_passes:
        power = 1 - bisect_power(lambda flat: passes(1 - flat) <= max_passes)
    raised = F.pow("share", F.lit(power))
    total = shares.agg(F.sum(raised)).head()[0]
    return Mixture(power, shares.select("source", "tokens", (raised / total).alias("weight"), (raised * F.lit(scale(power)) / F.col("tokens")).alias("passes")))


def mix_sources(
    documents: DataFrame,
    folder: str,
    target_entropy: float | None = None,
    max_passes: float | None = None,
    budget: int | None = None,
    blocks: int = BLOCKS,
    seed: int = 17,
) -> DataFrame:
    """The documents as often as the mixture asks for, with the place of each copy.

    Adds to the columns of ``documents``, or replaces: mix_tokens, mix_pass (from 0) and
    mix_place, the block's place in that pass. Sorting by these two, and then by
    a hash, gives the training order. A null source counts as one source of its
    own. Documents without tokens come once, in pass 0. ``folder`` is a new
    folder that all executors reach.
    """
    work = Workspace(folder)
    documents = documents.drop("mix_tokens", "mix_pass", "mix_place")
    block = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(blocks)).cast("int")
    counted = documents.withColumns({"mix_tokens": count_words(F.col("text")), "mix_block": block})
    sizes = work.keep(counted.groupBy("source", "mix_block").agg(F.sum("mix_tokens").alias("tokens")), "blocks")
    totals = work.keep(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "totals")
    mixture = choose_mixture(totals, target_entropy, max_passes, budget)

    # Whole passes hold every block; the last one holds those that begin within the budget.
    planned = sizes.join(mixture.sources.select(F.col("source").alias("s"), F.col("tokens").alias("all"), "passes"), F.col("source").eqNullSafe(F.col("s")))
    planned = planned.select("source", "mix_block", "tokens", "all", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))).alias("mix_pass"), "passes")
    order = Window.partitionBy("source", "mix_pass").orderBy(F.xxhash64("mix_block", "mix_pass", F.lit(seed)), "mix_block")
    placed = planned.withColumns({
        "mix_place": F.row_number().over(order),
        "before": F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)),
    })
    # A block goes in where its middle lies within the budget, which rounds to the nearest border.
    within = F.coalesce("before", F.lit(0)) + F.col("tokens") / 2 <= (F.col("passes") - F.col("mix_pass")) * F.col("all")
    chosen = placed.where(within | (F.col("mix_pass") + 1 <= F.col("passes"))).groupBy("source", "mix_block").agg(F.collect_list(F.struct("mix_pass", "mix_place")).alias("copies"))
    chosen = work.keep(chosen.select(F.col("source").alias("mix_source"), F.col("mix_block").alias("mix_chosen"), F.col("copies").alias("mix_copies")), "chosen")
    once = F.array(F.struct(F.lit(0).alias("mix_pass"), F.lit(0).alias("mix_place")))
    none = F.array().cast(chosen.schema["mix_copies"].dataType)
    # At most ``blocks`` narrow rows a source: far less than the documents, but not bounded, so Spark picks the join.
    joined = counted.join(chosen, F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_block") == F.col("mix_chosen")), "left")
    copies = F.explode(F.when(F.col("mix_tokens") > 0, F.coalesce("mix_copies", none)).otherwise(once))
    return joined.withColumn("mix_copy", copies).select(*documents.columns, "mix_tokens", "mix_copy.mix_pass", "mix_copy.mix_place")
