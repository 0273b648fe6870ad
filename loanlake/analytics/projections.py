"""Payment state and cash flow projections for active loans.

Spark aggregates loans into transition counts, so NumPy only handles a nine-state Markov chain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expm1,
    first,
    lead,
    lit,
    log1p,
    sequence,
    when,
)

from loanlake.analytics.portfolio import is_active, previous_open_state
from loanlake.functions.states import EXIT_STATES, STATES
from loanlake.layout import BALANCE, EXIT_CODE, LOAN_ID, RATE
from loanlake.operators.histories import history, get_latest_records
from loanlake.workspace import materialize

_STATE_INDEX = {state: index for index, state in enumerate(STATES)}
_MAX_TERM_MONTHS = 600


def _build_transition_matrix(moves: pd.DataFrame) -> np.ndarray:
    """Build a transition matrix from counts. States with no outgoing transitions are absorbing."""
    counts = np.zeros((len(STATES), len(STATES)))
    for row in moves.dropna(subset="from_state").itertuples():
        counts[_STATE_INDEX[row.from_state], _STATE_INDEX[row.to_state]] += row.n_moves
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def _project_state_probabilities(moves: pd.DataFrame, n_steps: int) -> pd.DataFrame:
    transition_matrix, step_probs, rows = (
        _build_transition_matrix(moves),
        np.eye(len(STATES)),
        [],
    )
    for step in range(1, n_steps + 1):
        step_probs = step_probs @ transition_matrix
        rows += [
            (STATES[i], step, STATES[j], prob)
            for (i, j), prob in np.ndenumerate(step_probs)
        ]
    return pd.DataFrame(rows, columns=["start", "step", "state", "chance"])


def state_projection(months: DataFrame, n_steps: int = 36) -> DataFrame:
    """Project the expected number of each vintage's active loans in each state, month by month.

    Probabilities are estimated from all observed transitions. A single pass over the histories
    counts both the transitions and the latest state of each active loan.
    """
    is_latest = lead("month_no").over(history()).isNull()
    is_latest_open = is_latest & (count(EXIT_CODE).over(history()) == 0)
    transitions = months.select(
        previous_open_state().alias("from_state"),
        col("state").alias("to_state"),
        when(is_latest_open, first("file_name").over(history())).alias("file_name"),
    )
    transitions = materialize(
        transitions.groupBy(*transitions.columns).count(), "moves"
    )

    # The UDF receives at most 90 rows and returns 81 per step, regardless of portfolio size.
    state_probs = (
        transitions.groupBy("from_state", "to_state")
        .agg(F.sum("count").alias("n_moves"))
        .groupBy(lit("all"))
        .applyInPandas(
            lambda moves: _project_state_probabilities(moves, n_steps),
            "start string, step int, state string, chance double",
        )
    )
    return (
        transitions.where(col("file_name").isNotNull())
        .select("file_name", col("to_state").alias("start"), "count")
        .join(broadcast(state_probs), "start")
        .groupBy("file_name", "step", "state")
        .agg(F.sum(col("count") * col("chance")).alias("expected_loans"))
    )


def _solve_absorption_probabilities(moves: pd.DataFrame) -> pd.DataFrame:
    """Compute the absorption probabilities of one year's Markov chain.

    States that cannot reach an exit are excluded, as they would make the linear system singular.
    """
    probs = _build_transition_matrix(moves)
    exits = [_STATE_INDEX[state] for state in EXIT_STATES]
    reachable = np.linalg.matrix_power(
        (probs > 0) | np.eye(len(STATES), dtype=bool), len(STATES)
    )
    transient = np.setdiff1d(np.flatnonzero(reachable[:, exits].any(axis=1)), exits)
    absorption = np.zeros((len(STATES), len(exits)))
    absorption[transient] = np.linalg.solve(
        np.eye(len(transient)) - probs[np.ix_(transient, transient)],
        probs[np.ix_(transient, exits)],
    )
    absorption = np.where(reachable[:, exits], absorption.clip(0, 1), 0.0)
    start_states = moves[["year", "from_state"]].drop_duplicates()
    exit_probs = absorption[start_states.from_state.map(_STATE_INDEX)]
    return start_states.assign(
        **{f"p_{state}": exit_probs[:, i] for i, state in enumerate(EXIT_STATES)}
    )


def lifetime_exit_probabilities(roll_rates: DataFrame) -> DataFrame:
    """Compute the lifetime probability of each exit type, holding each year's roll rates fixed."""
    schema = "year int, from_state string, p_prepaid double, p_defaulted double, p_removed double"
    transitions = roll_rates.select("year", "from_state", "to_state", "n_moves")
    return transitions.groupBy("year").applyInPandas(
        _solve_absorption_probabilities, schema
    )


def cash_flow_projection(
    curated: DataFrame, monthly_prepayment: float = 0.01
) -> DataFrame:
    """Project interest, scheduled principal and prepayments for active loans until maturity.

    A level-payment loan's balance after any step has a closed form that is linear in its current
    balance. Loans are therefore aggregated by vintage, rate and term before exploding into steps,
    and each step is computed independently.
    """
    term, step = col("term"), col("step")
    active_pools = (
        get_latest_records(curated)
        .withColumnRenamed("remaining_months_to_legal_maturity", "term")
        .where(is_active() & (col(RATE) > 0) & term.between(1, _MAX_TERM_MONTHS))
        .groupBy("file_name", (col(RATE) / 1200).alias("r"), "term")
        .agg(count(LOAN_ID).alias("n_loans"), F.sum(BALANCE).alias("balance"))
    )
    log_growth = log1p("r")
    remaining_term = term - step + 1
    balance_factor = expm1(-remaining_term * log_growth) / expm1(-term * log_growth)
    survival_factor = F.pow(lit(1 - monthly_prepayment), step - 1)
    opening = col("opening")
    scheduled = col("scheduled")
    principal_payment = opening * col("r") / expm1(remaining_term * log_growth)
    amounts: dict[str, Column] = {
        "n_loans": col("n_loans"),
        "interest": opening * col("r"),
        "scheduled": scheduled,
        "prepaid": (opening - scheduled) * monthly_prepayment,
        "closing": (opening - scheduled) * (1 - monthly_prepayment),
    }
    return (
        active_pools.withColumn("step", explode(sequence(lit(1), term)))
        .withColumn("opening", col("balance") * balance_factor * survival_factor)
        .withColumn(
            "scheduled", when(remaining_term == 1, opening).otherwise(principal_payment)
        )
        .groupBy("file_name", "step")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )
