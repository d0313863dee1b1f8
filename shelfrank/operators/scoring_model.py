"""A scoring model whose statistics are fitted once, so that scores are comparable across batches."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.scores import min_max_normalize
from shelfrank.functions.sql import literal
from shelfrank.operators.columns import select_columns, with_columns
from shelfrank.operators.features import feature_formulas
from shelfrank.operators.scaling import Quartiles, fit_quartiles
from shelfrank.operators.scoring import FeatureSet, add_score_percentile
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings
from shelfrank.storage.documents import load_document, save_document
from shelfrank.storage.scratch import stage


@dataclass(frozen=True)
class ScoringModel:
    """Settings, fitted quartiles and boosted score range. The bounds are None if fitted on empty input."""

    settings: ScoringSettings
    quartiles: Quartiles
    lowest: float | None
    highest: float | None
    ignored_weights: list[str] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: ScoringSettings = DEFAULT_SCORING,
        output_features: Collection[str] = (),
    ) -> ScoringModel:
        """Fit the statistics needed to score ``df`` and to scale ``output_features``."""
        features = FeatureSet.build(df, settings, output_features)
        quartiles = fit_quartiles(
            features.rows, features.continuous, settings.quartile_error
        )
        scaled = features.scaled(fitted=quartiles)
        # Weights that did not contribute to the fitted range must not affect later scores either.
        fit_settings = replace(
            settings,
            weights={
                name: settings.weights[name] for name in scaled.usable(settings.weights)
            },
        )
        boosted = replace(scaled, settings=fit_settings).boosted()
        [(min_score, max_score)] = boosted.selectExpr(
            "min(boosted_score)", "max(boosted_score)"
        ).collect()
        return cls(
            fit_settings,
            quartiles,
            min_score,
            max_score,
            sorted(settings.weights.keys() - fit_settings.weights.keys()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoringModel | None:
        """Load the latest model saved in the directory ``path``, or return None if there is none."""
        document = load_document(spark, path)
        if document is None:
            return None
        return cls(
            **{**document, "settings": ScoringSettings.from_dict(document["settings"])}
        )

    @property
    def has_scale(self) -> bool:
        """Whether the model was fitted on at least one row."""
        return self.lowest is not None

    def require(self, settings: ScoringSettings) -> None:
        """Raise ``ValueError`` if ``settings`` are neither the defaults nor those the model was fitted with."""
        weights = {name: settings.weights.get(name) for name in self.settings.weights}
        extra_weights = (
            settings.weights.keys() - weights.keys() - set(self.ignored_weights)
        )
        if settings != DEFAULT_SCORING and (
            extra_weights or replace(settings, weights=weights) != self.settings
        ):
            raise ValueError(
                "the saved model was fitted with other scoring settings; fit a new one"
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted statistics together with the weights used to fit them."""
        save_document(spark, path, asdict(self))

    def score(self, df: DataFrame, output_features: Collection[str] = ()) -> DataFrame:
        """Add ``output_features`` and the base, boosted and priority scores, the last clamped to 0..100.

        Rows are scored independently, so this is a stateless projection that also works on streaming DataFrames.
        """
        features = FeatureSet.build(df, self.settings, output_features)
        if unfitted := [
            name for name in features.continuous if name not in self.quartiles
        ]:
            raise ValueError(
                f"the model was fitted on a table without the features {unfitted}"
            )
        boosted = features.without_hidden(
            features.scaled(fitted=self.quartiles).boosted()
        )
        normalized = min_max_normalize(
            "boosted_score",
            f"double({literal(self.lowest)})",
            f"double({literal(self.highest)})",
        )
        return with_columns(
            boosted,
            {
                "priority_score": (
                    normalized if self.settings.normalize else "boosted_score"
                )
            },
        )


def score_wide_table(
    df: DataFrame, settings: ScoringSettings = DEFAULT_SCORING
) -> DataFrame:
    """Equivalent to ``score(df, settings, keep_features=True)``, for wide rows that are expensive to compute.

    All statistics come from a staged copy of only the columns they depend on. Descriptions and other
    large text columns are therefore computed once, for the output, and are never staged.
    """
    output_features = feature_formulas(df.columns, settings)
    inputs = FeatureSet.build(df, settings, output_features).inputs or df.columns[:1]
    inputs_df = stage(select_columns(df, *inputs))
    model = ScoringModel.fit(inputs_df, settings, output_features)
    return add_score_percentile(
        model.score(df, output_features),
        normalized=settings.normalize,
        counted_on=model.score(inputs_df),
    )
