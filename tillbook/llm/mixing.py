"""Mix sources to target weights using pivotal sampling (Deville and Tillé, Biometrika 1998).

A source with a sampling rate of 1.4 contributes each document once, and a second time with
probability 0.4. Independent draws would miss the target by many documents, so the fractional parts
are resolved in pairs instead: mass (expected words) moves from one unit to the other, preserving
both expectations, until one is rounded up or down. The undecided unit carries over to the next
pair, and the remainders of each small group are combined in a tree reduction. Only the last
undecided unit of a source is sampled independently.

Only built-in Spark expressions are used, and all draws are hash-based, so runs are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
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
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.columns import (
    WORD_PATTERN,
    row_identity,
    uniform,
    text_or_empty,
    word_count,
)
from tillbook.llm.staging import checkpoint_and_free_shuffles
from tillbook.toolkit.joins import lookup_join
from tillbook.toolkit.ordering import add_running_totals

# Unlike sums of doubles, sums of decimals do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(28,9)"
_SAMPLING_UNIT_KEYS = ["origin", "identity"]


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.select(col("source").cast("string")).distinct()
    numbered = add_running_totals(
        sources, [asc_nulls_last("source")], {"place": lit(1)}
    )
    cycle_index = ((col("place_so_far") - 1) % len(cycle)).cast("int")
    return numbered.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute how many copies of each document to sample. ``docs`` must also have a ``source``.

    A budget of ``total_share`` times the total word count is allocated to sources by ``weight``.
    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed
    to the other sources. The words sampled from a source differ from its target by less than one of
    its documents, and each document is sampled ``target / source_size`` times in expectation.
    ``fan_in`` is the group size in the tree reduction, which bounds how much of a source a task
    holds however large the source is.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, ``copies`` and the words ``taken``. A null source is treated like any other.
    Sources without a positive weight, null texts and texts without words are never sampled.
    Duplicate weights for a source are summed. Duplicate rows are sampled together as one unit.

    Texts are never truncated. Other columns are ignored regardless of name, and empty input returns
    no rows.
    """
    rounding = _RoundingResult(docs, weights, total_share, max_repeats, seed, fan_in)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return rounding.with_copies(rounding.sized).select(
        "identity.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Replicate rows according to :func:`plan_mix`, adding or replacing a 1-based ``copy``."""
    rounding = _RoundingResult(docs, weights, total_share, max_repeats, seed, fan_in)
    planned_df = rounding.with_copies(
        docs.select(*_sampling_columns(), struct("*").alias("row"))
    )
    copy_numbers = F.slice(sequence(lit(0), "copies"), 2, col("copies"))
    exploded_df = planned_df.select("row", explode(copy_numbers).alias("copy"))
    numbered_row = col("row").withField("copy", col("copy")).alias("row")
    return exploded_df.select(numbered_row).select("row.*")


def _source_join_key() -> Column:
    """Wrap the source in a struct for a null-safe join key, as structs with null fields match."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_columns() -> list[Column]:
    return [
        _source_join_key(),
        row_identity().alias("identity"),
        text_or_empty().rlike(WORD_PATTERN).alias("worded"),
    ]


def _sampling_rate() -> Column:
    return when(col("worded"), col("target") / col("source_size")).otherwise(0.0)


class _RoundingResult:
    """Row sizes, per-source targets, and the documents whose copy count is rounded up."""

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        total_share: float,
        max_repeats: int,
        seed: int,
        fan_in: int,
    ) -> None:
        if total_share < 0 or max_repeats < 1 or fan_in < 2:
            raise ValueError(
                "a mix needs total_share >= 0, max_repeats >= 1 and fan_in >= 2"
            )
        self.sized = checkpoint_and_free_shuffles(
            docs.select(*_sampling_columns(), word_count().alias("size"))
        )
        sources = self.sized.groupBy("origin").agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / fan_in).alias("leaves"),
        )
        self._sources = checkpoint_and_free_shuffles(
            _with_targets(sources, weights, total_share, max_repeats)
        )

        units = self.sized.groupBy(*_SAMPLING_UNIT_KEYS, "worded").agg(
            F.sum("size").alias("words")
        )
        fractional_unit = struct(
            "identity", "words", (col("words") * (_sampling_rate() % 1)).alias("mass")
        )
        leaf_id = pmod(xxhash64("identity", lit(seed)), col("leaves"))
        candidates = (
            lookup_join(units, self._sources, "origin", keys_from=self.sized)
            .select("origin", leaf_id.alias("node"), fractional_unit.alias("open"))
            .filter(col("open.mass") > 0)
        )
        max_leaves = self._sources.agg(F.max("leaves")).first()[0] or 1
        self._winners = _select_rounded_up_units(
            candidates, max_leaves, seed, fan_in
        ).withColumn("extra", lit(1))

    def with_copies(self, df: DataFrame) -> DataFrame:
        """Add the per-source statistics and the number of ``copies`` to each input row."""
        df = lookup_join(df, self._sources, "origin", keys_from=self.sized)
        df = lookup_join(df, self._winners, _SAMPLING_UNIT_KEYS, keys_from=self.sized)
        copies = floor(_sampling_rate()) + coalesce("extra", lit(0))
        return df.withColumn("copies", copies.cast("int"))


def _with_targets(
    sources: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: weight times a common level, up to its cap.

    As the level rises, sources reach their caps in order of ``size / weight``. Assuming that exactly
    the sources before a given one are capped never overestimates the level and is exact for one of
    them, so the level is the maximum of these estimates.
    """
    valid_weights = weights.filter(col("weight") > 0).select(
        _source_join_key(), col("weight").cast(_EXACT_DECIMAL_TYPE)
    )
    valid_weights = valid_weights.groupBy("origin").agg(
        F.sum("weight").cast(_EXACT_DECIMAL_TYPE).alias("weight")
    )
    weighted_df = checkpoint_and_free_shuffles(
        sources.join(valid_weights, "origin", "left")
    )
    size = col("source_size")
    weight = col("weight")
    cumulative_df = add_running_totals(
        weighted_df.filter(weight > 0),
        [size / weight.cast("double"), "origin"],
        {"size": size, "weight": weight},
    )
    budget = weighted_df.agg(F.sum(size) * total_share).scalar()
    remaining_budget = budget - (col("size_so_far") - size) * max_repeats
    remaining_weight = col("weight_total") - col("weight_so_far") + weight
    level = (
        cumulative_df.select((remaining_budget / remaining_weight).alias("level"))
        .agg(F.max("level"))
        .scalar()
    )
    target = least(
        size.cast("double") * max_repeats, coalesce(level * weight, lit(0.0))
    )
    return weighted_df.select(*sources.columns, target.alias("target"))


def _select_rounded_up_units(
    candidates: DataFrame, max_nodes: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the units that get an extra copy. Each source has at most ``max_nodes`` leaf nodes."""
    selected_dfs = []
    while True:
        draw = uniform("open.identity", lit(seed), lit(len(selected_dfs)))
        members = sort_array(collect_list(struct("open", draw.alias("draw"))))
        nodes = candidates.groupBy("origin", "node").agg(members.alias("members"))
        reduced_df = checkpoint_and_free_shuffles(
            nodes.select("origin", "node", _pivotal_sample("members").alias("state"))
        )
        selected_dfs.append(
            reduced_df.select("origin", explode("state.whole").alias("identity"))
        )
        parent = floor(col("node") / fan_in).alias("node")
        candidates = reduced_df.select("origin", parent, "state.open")
        if max_nodes == 1:
            break
        max_nodes = -(-max_nodes // fan_in)
    final_draw = uniform("open.identity", lit(seed), lit(len(selected_dfs)))
    final_selected_df = candidates.filter(
        final_draw * col("open.words") < col("open.mass")
    )
    return reduce(
        DataFrame.union,
        selected_dfs,
        final_selected_df.select("origin", "open.identity"),
    )


def _pivotal_sample(members_col: str) -> Column:
    """Reduce a node's units pairwise to those rounded up (``whole``) and one left ``open``."""
    first_unit = col(members_col)[0]["open"]
    empty_ids = F.slice(array(first_unit["identity"]), 1, 0)
    initial_state = struct(first_unit.alias("open"), empty_ids.alias("whole"))
    return aggregate(
        F.slice(members_col, 2, F.size(members_col)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, entrant: Column) -> Column:
    """Move as much mass as possible to one of two units, preserving each one's expected mass."""
    current, incoming = state["open"], entrant["open"]
    total_mass = current["mass"] + incoming["mass"]
    max_mass = least(current["words"], total_mass)
    min_mass = greatest(total_mass - incoming["words"], lit(0.0))

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        receiver_rounded_up = struct(
            donor.withField("mass", total_mass - receiver["words"]).alias("open"),
            concat(state["whole"], array(receiver["identity"])).alias("whole"),
        )
        donor_rounded_down = state.withField(
            "open", receiver.withField("mass", total_mass)
        )
        return when(total_mass >= receiver["words"], receiver_rounded_up).otherwise(
            donor_rounded_down
        )

    current_receives = (
        entrant["draw"] * (max_mass - min_mass) < current["mass"] - min_mass
    )
    return when(current_receives, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )
