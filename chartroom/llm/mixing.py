"""Mixing sources to target weights by pivotal dependent rounding, in built-in functions.

A source's target asks for a fractional number of copies of each of its documents. The whole part
is given outright, and the fractions are rounded in duels (Deville and Tillé, 1998): two documents
pool their expected words, and chance moves words between them until one is at a whole number. The
other carries the rest into its next duel. Each document so gets its expected number of copies,
and each source its target to within one document, which independent draws cannot promise.

Duels are fought in small groups, whose undecided documents meet in the groups one level up a
tree. No task ever sees much of a source, however large it is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chartroom.llm.corpus import (
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    let,
    text_or_empty,
    deterministic_uniform,
)
from chartroom.operators.frames import union_all
from chartroom.operators.joins import join_few, salted_join
from chartroom.runtime import ScratchTables, materialize, materialize_with_metrics

# How many undecided documents meet in a node of the tree.
FAN_IN = 64


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    ``weights`` are given by source, where an unnamed source weighs nothing, or as a pattern that
    repeats over the sources in code point order, null last. The sources share ``volume`` times
    the words of the corpus. None gives more than ``max_copies`` times its own words; the excess
    goes to the others by weight, as far as they can take it.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(f"no mix can follow {self}")


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per row: doc_id, source, its ``size`` in words, source_size, target, and its ``copies``.

    The null source is a source. A null or wordless text has size 0 and is never taken. Rows
    equal in id, text and source are all counted and rounded together, as one larger document.
    Draws are hashes of the rows and the seed: ties, row order and partitioning change nothing.
    """
    rows = materialize(_compute_unit_sizes(docs))
    plan = salted_join(rows, _allocate_copies(rows, recipe), "unit")
    return plan.select(
        "unit.doc_id", "unit.source", "size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Every row of ``docs``, unchanged, as many times as :func:`plan_mix` takes it."""
    with ScratchTables() as scratch:
        decisions = _allocate_copies(scratch.keep(_compute_unit_sizes(docs)), recipe)
    taken = decisions.filter("copies > 0").select("unit", "copies")
    rows = join_few(to_keyed_rows(docs, _sampling_unit_key()), taken, "unit")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def compute_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add the ``target`` in words to one row per ``source`` with its ``source_size``.

    Resharing the excess until none is left ends at one level of words per weight, cut off by each
    source's limit. Were the k sources with the least room per weight full, the rest would share
    what remains; the true level is the highest of these over all k.
    """
    if isinstance(recipe.weights, Mapping):
        named = recipe.weights.items()
        weight = coalesce(
            *[when(col("source").eqNullSafe(k), v) for k, v in named], lit(0)
        )
    else:
        turn = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        weight = lit([float(value) for value in recipe.weights])[
            turn % len(recipe.weights)
        ]
    room = when(col("weight") > 0, col("source_size") * recipe.max_copies).otherwise(0)

    by_room = Window.orderBy(try_divide("room", "weight"), "source")
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = {name: F.sum(name).over(by_room) - col(name) for name in ("room", "weight")}
    words_left = (
        F.sum("source_size").over(everyone) * float(recipe.volume) - full["room"]
    )
    weight_left = F.sum("weight").over(everyone) - full["weight"]
    target = least(
        "room", coalesce(F.max("level").over(everyone), lit(0)) * col("weight")
    )
    return (
        sources.withColumn("weight", weight.cast("double"))
        .withColumn("room", room)
        .withColumn("level", try_divide(words_left, weight_left))
        .select(*sources.columns, target.alias("target"))
    )


def _sampling_unit_key() -> Column:
    return document_key().withField("source", col("source")).alias("unit")


def _compute_unit_sizes(docs: DataFrame) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    return docs.select(_sampling_unit_key(), size.alias("size"))


def _allocate_copies(rows: DataFrame, recipe: MixConfig) -> DataFrame:
    """The ``copies`` of each unit, beside the size and target of its source."""
    stratum = struct("unit.source").alias("stratum")
    sources = rows.groupBy(stratum).agg(
        F.sum("size").alias("source_size"), ceil(count("*") / FAN_IN).alias("leaves")
    )
    sources = compute_source_targets(
        sources.withColumn("source", col("stratum.source")), recipe
    )
    sources, widest = materialize_with_metrics(sources, leaves=F.max("leaves"))

    expected = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
    units = rows.groupBy("unit").agg(F.sum("size").alias("size")).select("*", stratum)
    undecided = join_few(units, sources, "stratum").select(
        struct("source", "source_size", "target").alias("pool"),
        pmod(xxhash64(lit(recipe.seed), "unit"), "leaves").alias("node"),
        struct("size", "unit", expected.alias("copies")).alias("entry"),
    )

    with ScratchTables() as scratch:
        decided, nodes = [], widest["leaves"]
        while True:
            level = scratch.keep(
                _pivotal_sample_by_node(undecided, f"{recipe.seed}/{len(decided)}")
            )
            decided.append(level.filter(_fractional_copies(col("entry")) == 0))
            undecided = level.filter(_fractional_copies(col("entry")) > 0)
            if nodes <= 1:
                break
            undecided = undecided.withColumn("node", expr(f"node div {FAN_IN}"))
            nodes = -(-nodes // FAN_IN)
        # What is left of a source is one document, which has to settle its fraction alone.
        luck = deterministic_uniform(lit(f"{recipe.seed}/last"), col("entry.unit"))
        copies = floor("entry.copies") + (luck < _fractional_copies(col("entry"))).cast(
            "int"
        )
        return materialize(
            union_all([*decided, undecided]).select(
                "entry.unit",
                "pool.source_size",
                "pool.target",
                copies.cast("int").alias("copies"),
            )
        )


def _fractional_copies(entry: Column) -> Column:
    return entry["copies"] - floor(entry["copies"])


def _pivotal_sample_by_node(entries: DataFrame, seed: str) -> DataFrame:
    """Leave at most one fractional entry per node. The largest duel first, the small ones last."""

    def fight(fought: Column, challenger: Column) -> Column:
        holder = fought[0]
        settled = F.slice(fought, 2, F.size(fought))
        luck = deterministic_uniform(lit(seed), challenger["unit"])
        return (
            when(_fractional_copies(challenger) == 0, concat(fought, array(challenger)))
            .when(_fractional_copies(holder) == 0, concat(array(challenger), fought))
            .otherwise(concat(_pivotal_step(holder, challenger, luck), settled))
        )

    queue = col("queue")
    outcome = aggregate(F.slice(queue, 2, F.size(queue)), F.slice(queue, 1, 1), fight)
    return (
        entries.groupBy("pool", "node")
        .agg(sort_array(collect_list("entry"), asc=False).alias("queue"))
        .select("pool", "node", explode(outcome).alias("entry"))
    )


def _pivotal_step(one: Column, other: Column, luck: Column) -> Column:
    """Both entries after their duel: first the one that may still be fractional, then the settled.

    Words flow one way until the gainer is full or the loser empty. The odds of each direction are
    inverse to the words that it would move, so neither side's expected copies change.
    """

    def lack(entry: Column) -> Column:
        return (1 - _fractional_copies(entry)) * entry["size"]

    def spare(entry: Column) -> Column:
        return _fractional_copies(entry) * entry["size"]

    def settled(entry: Column, whole: Column) -> Column:
        return entry.withField("copies", whole.cast("double"))

    def shifted(entry: Column, words: Column) -> Column:
        old = entry["copies"]
        new = entry["copies"] + words / entry["size"]
        return entry.withField("copies", least(ceil(old), greatest(floor(old), new)))

    def flow(pair: Column) -> Column:
        gainer, loser = pair[0], pair[1]
        filled = array(
            shifted(loser, -lack(gainer)), settled(gainer, ceil(gainer["copies"]))
        )
        emptied = array(
            shifted(gainer, spare(loser)), settled(loser, floor(loser["copies"]))
        )
        return when(lack(gainer) <= spare(loser), filled).otherwise(emptied)

    to_one = least(lack(one), spare(other))
    to_other = least(lack(other), spare(one))
    one_gains = luck * (to_one + to_other) < to_other
    return let(when(one_gains, array(one, other)).otherwise(array(other, one)), flow)
