"""Exact two-way ridge regression that decomposes median prices into tenant and country effects.

Given the country effects, each tenant's effect has a closed form. Substituting it leaves a linear system with one
unknown per country, which tasks accumulate in a single pass regardless of the number of tenants.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.prices import to_cpm
from floorwright.operators.countries import collect_country_codes
from floorwright.operators.records import explode_country_records
from floorwright.plans.floor_update import build_latest_run
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize

PENALTY = 5.0


def price_level_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's price in every country in any tenant's latest file, even if missing from its own file."""
    run = build_latest_run(spark, data_dir)
    country_codes = collect_country_codes(InputTables(spark, data_dir).countries)
    records = explode_country_records(run.snapshots).withColumn(
        "country", F.lower("country")
    )
    observations = run.beside_tenants(
        records.filter(F.col("country").isin(country_codes) & (F.col("p50") > 0))
    )
    return fit_levels(observations, country_codes)


def fit_levels(
    observations: DataFrame, country_codes: list[str], penalty: float = PENALTY
) -> DataFrame:
    """Fit on ``p50`` values and return ``fitted_cpm`` and ``observations`` for each tenant and observed country."""
    country_idx = (
        F.array_position(F.lit(country_codes).cast("array<string>"), F.col("country"))
        - 1
    )
    cells = observations.groupBy("tenant_id", country_idx.alias("position")).agg(
        F.count("*").alias("count"), F.sum(F.ln("p50")).alias("total")
    )
    cell_struct = F.struct("position", "count", "total")
    tenant_cells = materialize(
        cells.groupBy("tenant_id").agg(F.collect_list(cell_struct).alias("cells"))
    )
    mean, country_effects, observed_indices = _solve_country_effects(
        tenant_cells, len(country_codes), penalty
    )

    def country_level(idx):
        return F.get(F.lit(country_effects), idx.cast("int")) + mean

    def sum_over_cells(term_fn):
        return F.aggregate("cells", F.lit(0.0), lambda acc, cell: acc + term_fn(cell))

    residual = sum_over_cells(
        lambda cell: cell["total"] - cell["count"] * country_level(cell["position"])
    )
    tenant_effects = tenant_cells.select(
        "tenant_id",
        (residual / (sum_over_cells(lambda cell: cell["count"]) + penalty)).alias(
            "effect"
        ),
        F.map_from_arrays("cells.position", "cells.count").alias("counts"),
    )
    tenant_countries = tenant_effects.withColumn(
        "position", F.explode(F.lit(observed_indices))
    )
    return tenant_countries.select(
        "tenant_id",
        F.get(
            F.lit(country_codes).cast("array<string>"), F.col("position").cast("int")
        ).alias("country"),
        F.zeroifnull(F.try_element_at("counts", "position")).alias("observations"),
        to_cpm(F.exp(F.col("effect") + country_level(F.col("position")))).alias(
            "fitted_cpm"
        ),
    )


def _solve_country_effects(
    tenant_cells: DataFrame, num_countries: int, penalty: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the overall mean, each country's effect, and the indices of the observed countries."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_countries + 2, num_countries))
        for batch in batches:
            cells = batch["cells"]
            tenant_idx = np.repeat(
                np.arange(len(cells)), cells.value_lengths().to_numpy()
            )
            country_idx, count, total = (
                field.to_numpy() for field in cells.flatten().flatten()
            )
            counts, totals = np.zeros((2, len(cells), num_countries))
            counts[tenant_idx, country_idx], totals[tenant_idx, country_idx] = (
                count,
                total,
            )
            tenant_weights = counts.T / (counts.sum(axis=1) + penalty)
            residuals = totals.sum(axis=0) - tenant_weights @ totals.sum(axis=1)
            sums += np.vstack([tenant_weights @ counts, counts.sum(axis=0), residuals])
        yield pa.record_batch({"slot": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = tenant_cells.select("cells").mapInArrow(
        compute_partial_sums, "slot bigint, value double"
    )
    sparse_sums = (
        partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.zeros((num_countries + 2, num_countries))
    sums.flat[sparse_sums["slot"].to_numpy()] = sparse_sums["value"].to_numpy()
    cross_terms = sums[:num_countries]
    counts = sums[num_countries]
    residuals = sums[num_countries + 1]

    mean = (
        tenant_cells.select(F.inline("cells"))
        .agg(F.sum("total") / F.sum("count"))
        .first()[0]
        or 0.0
    )
    normal_matrix = np.diag(counts) - cross_terms
    effects = np.linalg.solve(
        normal_matrix + penalty * np.eye(num_countries),
        residuals - mean * normal_matrix.sum(axis=1),
    )
    return mean, effects, np.flatnonzero(counts)
