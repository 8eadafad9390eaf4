"""Newton's method for smooth convex losses that are summed over a table.

With a few dozen terms the Hessian is tiny, and Newton's method converges in about six passes over the data, whereas
a first-order optimizer needs dozens. Each pass runs in Spark and collects only fixed-size sums to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.errors import ChurnhouseError
from churnhouse.operators.execution import merge_partition_key

PARTIAL_SUMS_SCHEMA = "sums array<double>"

_MAX_PASSES = 200
# Both tolerances are relative to the loss, so they do not depend on the row count. The first is the smallest
# improvement worth another pass; the second is the largest increase attributable to summation order alone.
_CONVERGENCE_TOLERANCE = 1e-12
_SUMMATION_TOLERANCE = 1e-11


def merge_partial_sums(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum the ``sums`` arrays element-wise with a two-stage aggregation. Return zeros for empty input."""
    vectors = partial_sums.groupBy(merge_partition_key()).agg(
        Summarizer.sum(array_to_vector(F.col("sums"))).alias("sums")
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no vectors to sum.
    totals = (
        vectors.groupBy(F.lit(True))
        .agg(Summarizer.sum(F.col("sums")).alias("total"))
        .collect()
    )
    return totals[0].total.toArray() if totals else np.zeros(size)


def as_blocks(rows: DataFrame) -> DataFrame:
    """Serialize each Arrow batch to one binary value, which avoids converting the rows again on every pass."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return rows.mapInArrow(serialize_batches, "block binary")


def sum_over_blocks(
    blocks: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``statistic`` to each batch serialized by ``as_blocks`` and sum the resulting length-``size`` vectors."""

    def sum_partition(
        block_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            block.as_buffer()
            for block_batch in block_batches
            for block in block_batch["block"]
        )
        batches = (pa.ipc.open_stream(buffer).read_next_batch() for buffer in buffers)
        yield pa.record_batch({"sums": [sum(map(statistic, batches), np.zeros(size))]})

    return merge_partial_sums(
        blocks.mapInArrow(sum_partition, PARTIAL_SUMS_SCHEMA), size
    )


def packed_objective_size(num_terms: int) -> int:
    """Return the length of the concatenated loss, gradient and flattened Hessian."""
    return 1 + num_terms + num_terms * num_terms


def minimize(
    objective_fn: Callable[[np.ndarray], np.ndarray],
    ridge: np.ndarray,
    num_problems: int = 1,
) -> np.ndarray:
    """Return the coefficients that minimize each problem's loss plus ``sum(ridge * coefficients ** 2) / 2``.

    ``objective_fn`` takes one row of coefficients per problem and returns the packed loss, gradient and Hessian for
    each, so all problems share every pass over the data. A step that does not reduce the loss is halved.
    """
    num_terms = len(ridge)
    best_coefs = np.zeros((num_problems, num_terms))
    steps = np.zeros((num_problems, num_terms))
    best_losses = np.full(num_problems, np.inf)
    unconverged = set(range(num_problems))
    for _ in range(_MAX_PASSES):
        trials = best_coefs + steps
        objectives = objective_fn(trials).reshape(num_problems, -1)
        for problem in sorted(unconverged):
            trial = trials[problem]
            objective = objectives[problem]
            loss = objective[0] + ridge @ trial**2 / 2
            if not np.isfinite(objective).all() or loss - best_losses[
                problem
            ] > _SUMMATION_TOLERANCE * (1 + abs(loss)):
                steps[problem] /= 2
                continue
            gradient = objective[1 : 1 + num_terms] + ridge * trial
            hessian = objective[1 + num_terms :].reshape(
                num_terms, num_terms
            ) + np.diag(ridge)
            best_coefs[problem], best_losses[problem] = trial, loss
            steps[problem] = -np.linalg.solve(hessian, gradient)
            if -gradient @ steps[problem] < _CONVERGENCE_TOLERANCE * (1 + abs(loss)):
                unconverged.remove(problem)
        if not unconverged:
            return best_coefs + steps
    raise ChurnhouseError(f"The fit did not converge in {_MAX_PASSES} passes")
