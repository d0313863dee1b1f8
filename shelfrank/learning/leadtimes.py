"""Impute missing lead times, which the scorer would otherwise treat as the best possible value.

The model is additive and uses exact medians, which minimize absolute error and are robust to
outlier labels. A prediction is the median lead time for the category and stock status, plus
the manufacturer's median residual.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import literal
from shelfrank.operators.columns import aggregate, select_columns, with_columns
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.quantiles import grouped_quantiles, quantiles
from shelfrank.sources.tables import FolderTable
from shelfrank.storage.documents import load_document, save_document

MIN_ROWS_PER_MANUFACTURER = 10

_GROUP_KEYS = ("category", "out_of_stock")
_FEATURE_EXPRS = {
    "out_of_stock": "inventory <=> 0",
    "maker": "nullif(lower(trim(manuf)), '')",
}


@dataclass(frozen=True)
class LeadtimeModel:
    """The global median, ``typical_weeks`` per category and stock status, and ``offset_weeks`` per manufacturer."""

    overall_weeks: float
    cells: DataFrame
    makers: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame, model_dir: str) -> LeadtimeModel:
        """Fit the model on rows with a known ``leadtime_weeks`` and save it to ``model_dir``."""
        spark = training_df.sparkSession
        features_df = with_columns(training_df, _FEATURE_EXPRS)
        label_exprs = {"weeks": "leadtime_weeks"}
        medians_table = FolderTable(spark, f"{model_dir}/cells")
        offsets_table = FolderTable(spark, f"{model_dir}/makers")

        medians_table.replace(
            select_columns(
                grouped_quantiles(features_df, label_exprs, [0.5], _GROUP_KEYS),
                *_GROUP_KEYS,
                typical_weeks="weeks[0]",
            )
        )
        known_manufacturer_df = features_df.filter("maker IS NOT NULL")
        with_medians_df = join_lookup(
            known_manufacturer_df, medians_table.read(), _GROUP_KEYS, match_nulls=True
        )
        offsets_df = grouped_quantiles(
            with_medians_df,
            {"weeks": "leadtime_weeks - typical_weeks"},
            [0.5],
            ["maker"],
        )
        frequent_manufacturers_df = aggregate(
            known_manufacturer_df, ["maker"], {"seen": "count(*)"}
        ).filter(f"seen >= {MIN_ROWS_PER_MANUFACTURER}")
        offsets_table.replace(
            select_columns(
                offsets_df.join(frequent_manufacturers_df, "maker"),
                "maker",
                offset_weeks="weeks[0]",
            )
        )

        # The metadata is written last and pins the exact table versions, so the model is committed atomically.
        global_median = quantiles(features_df, label_exprs, [0.5]).get("weeks", [0.0])[
            0
        ]
        table_paths = {
            "cells": medians_table.data_folder(),
            "makers": offsets_table.data_folder(),
        }
        versions = {name: path.rpartition("/")[2] for name, path in table_paths.items()}
        save_document(spark, model_dir, {"overall_weeks": global_median, **versions})
        return cls(global_median, medians_table.read(), offsets_table.read())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LeadtimeModel:
        """Load the latest model saved in ``model_dir``."""
        metadata = load_document(spark, model_dir)
        if metadata is None:
            raise FileNotFoundError(f"no lead-time model is saved in {model_dir}")
        lookup_dfs = (
            FolderTable(spark, f"{model_dir}/{name}/{metadata[name]}").read()
            for name in ("cells", "makers")
        )
        return cls(metadata["overall_weeks"], *lookup_dfs)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_weeks`` and ``baseline_weeks``, the prediction without the manufacturer offset."""
        with_medians_df = join_lookup(
            with_columns(df, _FEATURE_EXPRS), self.cells, _GROUP_KEYS, match_nulls=True
        )
        baseline = f"coalesce(typical_weeks, {literal(self.overall_weeks)})"
        return select_columns(
            join_lookup(with_medians_df, self.makers, ["maker"]),
            *df.columns,
            baseline_weeks=baseline,
            predicted_weeks=f"greatest({baseline} + coalesce(offset_weeks, 0D), 0D)",
        )
