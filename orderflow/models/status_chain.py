"""Predict the final status of order lines by modelling status transitions as an absorbing Markov chain."""

import numpy as np
from pyspark.sql import DataFrame

from orderflow.functions.status import is_known_status
from orderflow.reports.lifecycle import status_intervals
from orderflow.sources.literal import literal_df


def compute_outcome_probabilities(raw: DataFrame) -> DataFrame:
    """For each pair of known statuses, return the probability that a line in the first ends in the second.

    Spark counts transitions and terminations. Six statuses give at most 36 counts, so the driver solves the chain.
    """
    counts = (
        status_intervals(raw.where(is_known_status("status")))
        .groupBy("status", "next_status")
        .count()
        .collect()
    )
    statuses = sorted({status for status, _, _ in counts})
    transitions, terminations = np.zeros((2, len(statuses), len(statuses)))
    for status, next_status, count in counts:
        matrix = terminations if next_status is None else transitions
        matrix[statuses.index(status), statuses.index(next_status or status)] = count
    probabilities = _solve_absorption_probabilities(transitions, terminations)
    rows = [
        (statuses[start], statuses[end], float(prob))
        for (start, end), prob in np.ndenumerate(probabilities)
    ]
    return literal_df(
        raw.sparkSession, rows, "from_status string, final_status string, chance double"
    )


def _solve_absorption_probabilities(
    transitions: np.ndarray, terminations: np.ndarray
) -> np.ndarray:
    """Solve ``visits @ P = transitions @ P + terminations``. Every observed line terminates, so a solution exists."""
    visits = np.diag((transitions + terminations).sum(axis=1))
    reachable = np.linalg.matrix_power(visits + transitions > 0, len(transitions))
    return np.where(
        reachable, np.linalg.solve(visits - transitions, terminations), 0.0
    ).clip(0.0, 1.0)
