"""Compute Markov chain absorption probabilities by iterative state elimination.

A state is eliminated by redirecting its incoming transitions to the targets of its outgoing ones. This
preserves absorption probabilities, so the result is the exact limit, however slowly the chain converges.
Each iteration eliminates all states with a lower elimination cost than their neighbours. Chains, rings
and stars thus take a logarithmic number of iterations, and high-degree hubs are eliminated after their
spokes. Only fully connected states need one iteration each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from hirelens.functions.numbers import total
from hirelens.operators.frames import union_by_name, sum_by
from hirelens.operators.joins import lookup_join
from hirelens.runtime import ScratchTables, materialize


def absorption_probabilities(
    transitions: DataFrame, absorbing_states: Sequence[str]
) -> DataFrame:
    """Return the outgoing transition `count` and absorption probabilities (`chances`) for each source `state`.

    `transitions` must have one row per `state` and `target`, with a `count`, and no transitions out of
    an absorbing state. A random walk also stops at any other state without outgoing transitions, and
    may cycle indefinitely, so the probabilities sum to at most 1.
    """
    transitions = materialize(transitions)
    scratch = ScratchTables()
    steps = _drop_self_loops(
        transitions.select(
            "state", "target", col("count").cast("double").alias("weight")
        )
    )
    while not (
        removable := scratch.put("passable", _find_removable_states(steps))
    ).isEmpty():
        steps = scratch.put(
            "steps", _bypass(steps, _select_independent_states(removable, steps))
        )
    scratch.release("passable")

    probabilities = array(
        *(
            total("weight", col("target") == state) / F.sum("weight")
            for state in absorbing_states
        )
    )
    state_probabilities = steps.groupBy("state").agg(probabilities.alias("chances"))
    totals = transitions.groupBy("state").agg(F.sum("count").alias("count"))
    zeros = lit([0.0] * len(absorbing_states))
    return totals.join(state_probabilities, "state", "left").withColumn(
        "chances", coalesce("chances", zeros)
    )


def _drop_self_loops(steps: DataFrame) -> DataFrame:
    """Drop self-loops and transitions without a positive weight.

    Self-loops only delay absorption. Filtering them out requires no subtraction, so no precision is lost.
    """
    return steps.filter((col("state") != col("target")) & (col("weight") > 0))


def _find_removable_states(steps: DataFrame) -> DataFrame:
    """Return states with both incoming and outgoing transitions.

    Each row holds the `state`, its total outgoing weight (`leaving`) and its elimination `cost`.
    """
    endpoints = union_by_name(
        steps.select("state", lit(1).alias("exits"), col("weight").alias("leaving")),
        steps.select(col("target").alias("state"), lit(1).alias("entries")),
    )
    cost = struct(
        (col("entries") * col("exits")).alias("new_steps"),
        xxhash64("state").alias("lot"),
        "state",
    )
    return (
        sum_by(endpoints, "state")
        .dropna()
        .select("state", "leaving", cost.alias("cost"))
    )


def _select_independent_states(removable: DataFrame, steps: DataFrame) -> DataFrame:
    """Select an independent set: the states with a lower cost than all their removable neighbours."""
    costs = removable.select("state", "cost")
    adjacent_pairs = lookup_join(
        lookup_join(steps, costs, "state", "inner"),
        costs.toDF("target", "other_cost"),
        "target",
        "inner",
    )
    higher_cost_states = adjacent_pairs.select(
        greatest("cost", "other_cost").state.alias("state")
    ).distinct()
    return removable.join(higher_cost_states, "state", "left_anti")


def _bypass(steps: DataFrame, eliminated: DataFrame) -> DataFrame:
    """Redirect transitions that enter the `eliminated` states to those states' successors.

    Eliminated states keep their outgoing transitions, which later iterations continue to update.
    """
    outgoing = lookup_join(steps, eliminated, "state", "inner").select(
        col("state").alias("target"),
        col("target").alias("beyond"),
        expr("weight / leaving").alias("share"),
    )
    redirected = lookup_join(steps, outgoing, "target").select(
        "state",
        coalesce("beyond", "target").alias("target"),
        (col("weight") * coalesce("share", lit(1.0))).alias("weight"),
    )
    return sum_by(_drop_self_loops(redirected), "state", "target")
