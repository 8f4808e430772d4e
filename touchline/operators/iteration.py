"""Iteration of a DataFrame transformation until convergence."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from touchline.sources.scratch import materialize_with_metric


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    not_converged: Column,
    steps_per_write: int,
    max_steps: int | None = None,
) -> DataFrame:
    """Apply `step` until the aggregate condition `not_converged` no longer holds for the state.

    Several steps run as one Spark query, so the tables they join are shuffled only once. The state
    is then checkpointed, which limits recomputation after an executor is lost. `step` should read
    its input only once, or the plan doubles in size with every step.
    """
    step_count = 0
    while max_steps is None or step_count < max_steps:
        for _ in range(steps_per_write):
            state = step(state)
        step_count += steps_per_write
        state, should_continue = materialize_with_metric(state, not_converged)
        if not should_continue:
            return state
    raise RuntimeError(f"the iteration has not settled after {step_count} steps")
