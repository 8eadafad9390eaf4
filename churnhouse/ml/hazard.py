"""Cox proportional hazards model of churn over tenure, stratified by contract type."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.functions.services import holds
from churnhouse.ml import newton
from churnhouse.operators.execution import materialize
from churnhouse.operators.reshape import create_local_dataframe
from churnhouse.schema import ADD_ONS

FLAG_TERMS = ("senior_citizen", "partner", "dependents", "paperless_billing", *ADD_ONS)
TERMS = (*FLAG_TERMS, "monthly_charges")

# Number of salt buckets used to spread each (stratum, tenure) cell across tasks.
_PIECES_PER_CELL = 16
_TENURES_PER_BAND = 16_384
# Log scales are rounded to multiples of this so that most batches share a scale and their moments sum directly.
_SCALE_STEP = 64
_CELL_SCHEMA = (
    "stratum long, band long, tenure long, log_scale double, sums array<double>"
)


def hazard_ratios(customers: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Estimate each term's hazard ratio for monthly churn. Monthly charges are measured in units of 100.

    The fit minimises the mean negative log partial likelihood, with Breslow's method for ties, plus ``penalty`` times
    the squared coefficients. Active customers are right-censored: at risk up to and including their tenure.
    """
    labelled_df = customers.filter(F.col("churned").isNotNull())
    profiles = labelled_df.groupBy(
        F.xxhash64("contract_type").alias("stratum"),
        "tenure",
        *(holds(name).alias(name) for name in FLAG_TERMS),
        (F.col("monthly_charges").cast("double") / 100).alias("monthly_charges"),
    ).agg(F.count("*").alias("customers"), F.count_if("churned").alias("events"))
    salt = F.pmod(F.xxhash64(*TERMS), F.lit(_PIECES_PER_CELL))
    sorted_df = materialize(
        profiles.repartition("stratum", "tenure", salt).sortWithinPartitions(
            "stratum", "tenure"
        )
    )
    customer_count, *sums = sorted_df.selectExpr(
        "sum(customers)", *(f"sum(events * {name})" for name in TERMS)
    ).first()
    event_sums = np.array(sums, dtype=float)

    def evaluate_objective(candidates: np.ndarray) -> np.ndarray:
        event_contribution = np.r_[
            event_sums @ candidates[0], event_sums, np.zeros(len(TERMS) ** 2)
        ]
        return (
            _risk_set_loss_and_derivatives(sorted_df, candidates[0])
            - event_contribution
        )

    if customer_count:
        (coefficients,) = newton.minimize(
            evaluate_objective, np.full(len(TERMS), 2 * penalty * customer_count)
        )
    else:
        coefficients = np.zeros(len(TERMS))
    ratios = zip(TERMS, np.exp(coefficients).tolist())
    return create_local_dataframe(
        customers.sparkSession, ratios, "term string, hazard_ratio double"
    )


def _risk_set_loss_and_derivatives(
    profiles: DataFrame, coefficients: np.ndarray
) -> np.ndarray:
    """Compute the sum over events of the log of the risk set's total hazard, with its gradient and Hessian.

    Spark reduces each (stratum, tenure) cell to its event count and the hazard-weighted moments of (1, terms). A
    two-level prefix sum accumulates them by descending tenure, first across tenure bands and then within each band, so
    task input does not grow with the customer count. Moments carry a log scale so extreme prices cannot overflow them.
    """
    terms = TERMS
    dim = len(TERMS) + 1
    scale_step = _SCALE_STEP
    band_width = _TENURES_PER_BAND

    def compute_cell_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.schema.names}
            x = np.column_stack(
                [np.ones(batch.num_rows), *(columns[name] for name in terms)]
            )
            log_hazards = x[:, 1:] @ coefficients
            same_cell = (np.diff(columns["stratum"]) == 0) & (
                np.diff(columns["tenure"]) == 0
            )
            bounds = np.flatnonzero(np.r_[True, ~same_cell, True])
            starts = bounds[:-1]
            log_scales = (
                np.round(np.maximum.reduceat(log_hazards, starts) / scale_step)
                * scale_step
            )
            hazards = columns["customers"] * np.exp(
                log_hazards - np.repeat(log_scales, np.diff(bounds))
            )
            weighted_x = x * hazards[:, None]
            moments = [
                (weighted_x[start:end].T @ x[start:end]).ravel()
                for start, end in pairwise(bounds)
            ]
            tenures = columns["tenure"][starts].astype(np.int64)
            yield pa.record_batch(
                {
                    "stratum": columns["stratum"][starts],
                    "band": tenures // band_width,
                    "tenure": tenures,
                    "log_scale": log_scales,
                    "sums": list(
                        np.column_stack(
                            [np.add.reduceat(columns["events"], starts), moments]
                        )
                    ),
                }
            )

    def accumulate_moments(cells: pa.Table, key: str) -> tuple[np.ndarray, ...]:
        """Return distinct key values in descending order with their event counts, log scales and cumulative moments."""
        sorted_cells = cells.sort_by([(key, "descending")])
        values = sorted_cells[key].to_numpy()
        cell_scales = sorted_cells["log_scale"].to_numpy()
        sums = (
            sorted_cells["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(values), -1)
        )
        log_scales = np.maximum.accumulate(cell_scales)
        moments = sums[:, 1:] * np.exp(cell_scales - log_scales)[:, None]
        for start, end in pairwise(
            np.flatnonzero(np.r_[True, np.diff(log_scales) > 0, True])
        ):
            if start:
                moments[start] += moments[start - 1] * np.exp(
                    log_scales[start - 1] - log_scales[start]
                )
            moments[start:end] = np.cumsum(moments[start:end], axis=0)
        last = np.flatnonzero(np.r_[np.diff(values) != 0, True])
        return (
            values[last],
            np.diff(np.cumsum(sums[:, 0])[last], prepend=0),
            log_scales[last],
            moments[last],
        )

    def compute_carry_in(bands: pa.Table) -> pa.Table:
        """For each band, summarise all higher bands as one zero-event cell just above its tenure range."""
        band_ids, _, log_scales, moments = accumulate_moments(bands, "band")
        sums = pa.array(
            list(np.pad(moments[:-1], [(0, 0), (1, 0)])), pa.list_(pa.float64())
        )
        cell_keys = {
            "band": band_ids[1:],
            "tenure": (band_ids[1:] + 1) * band_width,
            "log_scale": log_scales[:-1],
        }
        return pa.table(
            {"stratum": bands["stratum"][: len(sums)], **cell_keys, "sums": sums}
        )

    def compute_band_objective(cells: pa.Table) -> pa.Table:
        _, events, log_scales, moments = accumulate_moments(cells, "tenure")
        expected = (moments / moments[:, :1]).reshape(-1, dim, dim)
        means = expected[:, 0, 1:]
        hessian = (
            np.tensordot(events, expected[:, 1:, 1:], 1) - (means.T * events) @ means
        )
        loss = events @ (log_scales + np.log(moments[:, 0]))
        return pa.table({"sums": [np.r_[loss, events @ means, hessian.ravel()]]})

    cells = _sum_arrays_by_key(
        profiles.mapInArrow(compute_cell_moments, _CELL_SCHEMA),
        "stratum",
        "band",
        "tenure",
        "log_scale",
    )
    carry_in = (
        _sum_arrays_by_key(cells, "stratum", "band", "log_scale")
        .groupBy("stratum")
        .applyInArrow(compute_carry_in, _CELL_SCHEMA)
    )
    partial_sums = (
        cells.union(carry_in)
        .groupBy("stratum", "band")
        .applyInArrow(compute_band_objective, newton.PARTIAL_SUMS_SCHEMA)
    )
    return newton.merge_partial_sums(
        partial_sums, newton.packed_objective_size(len(terms))
    )


def _sum_arrays_by_key(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias("sums")
    )
