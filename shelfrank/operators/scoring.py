"""Scoring pipeline: features, robust scaling, weighted sum, boosts, 0..100 normalization and percentile.

Three steps need statistics over all rows: the quartiles, the score range and the row count per score.
Each takes one pre-aggregated scan of a few columns, and the input rows are never shuffled. The input is
therefore read several times; pass a stored table, or ``stage`` an expensive DataFrame first.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfrank.functions import scores
from shelfrank.functions.sql import quoted
from shelfrank.operators.columns import (
    aggregate,
    numeric_columns,
    select_columns,
    with_columns,
)
from shelfrank.operators.features import (
    add_extra_features,
    feature_formulas,
    fill_missing,
)
from shelfrank.operators.joins import join_group_statistics
from shelfrank.operators.ranking import (
    PERCENTILE,
    RANK_FROM_TOP,
    sort_by_score_desc,
    with_rank_metrics,
)
from shelfrank.operators.scaling import (
    Quartiles,
    apply_quartiles,
    robust_scale,
    scalable_columns,
)
from shelfrank.settings import DEFAULT_SCORING, ScoringSettings

log = logging.getLogger(__name__)

_INPUT_PREFIX = "_given_"


@dataclass(frozen=True)
class FeatureSet:
    """A DataFrame with feature columns and the metadata needed to score it.

    Attributes:
        rows: The input columns and the features.
        settings: The settings used to build the features.
        boosts: The active boosts. Their conditions are evaluated on scaled features and unscaled inputs.
        generated: The standard features that were added.
        hidden: Generated features that are excluded from the output. An input column with the same name
            as one of them is preserved under a temporary name.
        continuous: The columns that need scaling. Input columns among them are copied
            so that their unscaled values can be restored.
        inputs: The input columns that the score and the scaled features depend on.
    """

    rows: DataFrame
    settings: ScoringSettings
    boosts: Sequence[scores.Boost]
    generated: Sequence[str]
    hidden: Sequence[str]
    continuous: Sequence[str]
    inputs: Sequence[str]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: ScoringSettings,
        output_features: Collection[str] = (),
    ) -> FeatureSet:
        """Add row-level features. Quartiles cost a scan, so only referenced or output features will be scaled."""
        feature_exprs = feature_formulas(df.columns, settings)
        hidden = [name for name in feature_exprs if name not in output_features]
        shadowed_inputs = {
            f"{_INPUT_PREFIX}{name}": quoted(name)
            for name in df.columns
            if name.lower() in hidden
        }
        features_df = with_columns(
            fill_missing(df) if settings.impute else df, feature_exprs | shadowed_inputs
        )
        boosts = settings.boosts
        if boosts is None:
            boosts = scores.standard_boosts(df.columns, settings.raw_demand_boost)

        conditions = [
            scores.is_unavailable(df.columns),
            *(boost.condition for boost in boosts),
        ]
        referenced = {
            *settings.weights,
            *_referenced_columns(features_df.columns, settings.extra_features.values()),
            *_referenced_columns(feature_exprs, conditions),
        }
        required = referenced | (feature_exprs.keys() & set(output_features))
        continuous = [
            name for name in scalable_columns(features_df) if name in required
        ]
        used_exprs = [
            feature_exprs.get(name, name) for name in {*referenced, *continuous}
        ]
        inputs = _referenced_columns(df.columns, [*conditions, *used_exprs])

        raw_copies = {
            f"_raw_{name}": quoted(name)
            for name in continuous
            if name not in feature_exprs
        }
        return cls(
            with_columns(features_df, raw_copies),
            settings,
            boosts,
            list(feature_exprs),
            hidden,
            continuous,
            inputs,
        )

    @property
    def _copies(self) -> dict[str, str]:
        return {
            name: f"_raw_{name}"
            for name in self.continuous
            if name not in self.generated
        }

    def scaled(
        self, by: Sequence[str] = (), fitted: Quartiles | None = None
    ) -> FeatureSet:
        """Scale by per-group quartiles, or by ``fitted`` quartiles if given, then add the extra features."""
        if fitted is None:
            df = robust_scale(
                self.rows, self.continuous, by, self.settings.quartile_error
            )
        else:
            df = apply_quartiles(
                self.rows, {name: fitted[name] for name in self.continuous}
            )
        return replace(self, rows=add_extra_features(df, self.settings))

    def usable(self, features: Iterable[str]) -> list[str]:
        """Return the features that exist as numeric columns, and log a warning for the rest."""
        numeric = {
            name for name in numeric_columns(self.rows) if not name.startswith("_")
        }
        if unknown := [name for name in features if name not in numeric]:
            log.warning(
                "weights that name no feature add nothing: %s", ", ".join(unknown)
            )
        return [name for name in features if name in numeric]

    def base_score(self, weights: Mapping[str, float]) -> str:
        """Return a SQL expression for the weighted sum, which is 0 for unavailable components."""
        valid_weights = {name: weights[name] for name in self.usable(weights)}
        return scores.zero_if_unavailable(
            scores.weighted_sum(valid_weights, self.continuous), self.rows.columns
        )

    def evaluate(self, exprs: Mapping[str, str]) -> DataFrame:
        """Add columns computed from the scaled features, and restore the unscaled input columns."""
        restore_exprs = {name: quoted(backup) for name, backup in self._copies.items()}
        return with_columns(self.rows, {**exprs, **restore_exprs}).drop(
            *self._copies.values()
        )

    def boosted(self) -> DataFrame:
        """Return the rows with ``base_score`` and ``boosted_score`` added."""
        base_df = self.evaluate({"base_score": self.base_score(self.settings.weights)})
        return with_columns(
            base_df, {"boosted_score": scores.boosted("base_score", self.boosts)}
        )

    def without_hidden(self, df: DataFrame) -> DataFrame:
        """Drop the hidden features and restore any input columns they shadowed."""
        backups = {
            name.removeprefix(_INPUT_PREFIX): name
            for name in df.columns
            if name.startswith(_INPUT_PREFIX)
        }
        restored = with_columns(
            df, {name: quoted(backup) for name, backup in backups.items()}
        )
        return restored.drop(
            *backups.values(), *(set(self.hidden) - {name.lower() for name in backups})
        )


def select_scoring_columns(
    df: DataFrame, settings: ScoringSettings, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns`` and the columns needed to score with these settings."""
    return select_columns(
        df, *dict.fromkeys([*extra_columns, *FeatureSet.build(df, settings).inputs])
    )


def _referenced_columns(columns: Iterable[str], exprs: Iterable[str]) -> list[str]:
    """Return the column names that appear as a whole word in any of the expressions."""
    text = " ".join(exprs)
    return [
        name
        for name in columns
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", text, re.IGNORECASE)
    ]


def normalize(
    df: DataFrame, source_columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Min-max normalize to 0..100 per group. ``source_columns`` maps each output column to its source."""
    bounds, exprs = {}, {}
    for i, (name, source) in enumerate(source_columns.items()):
        min_column = f"_lowest_{i}"
        max_column = f"_highest_{i}"
        bounds |= {
            min_column: f"min({quoted(source)})",
            max_column: f"max({quoted(source)})",
        }
        exprs[name] = scores.min_max_normalize(quoted(source), min_column, max_column)
    return with_columns(
        join_group_statistics(df, aggregate(df, by, bounds), by), exprs
    ).drop(*bounds)


def add_score_percentile(
    scored: DataFrame,
    by: Sequence[str] = (),
    normalized: bool = True,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``score_percentile``: the ascending rank of ``priority_score`` as a percentage, with ties averaged."""
    rank_expr = "priority_score" if normalized else scores.ranking_key("priority_score")
    return with_rank_metrics(
        scored, rank_expr, {"score_percentile": PERCENTILE}, by, normalized, counted_on
    )


def add_score_rank(
    scored: DataFrame, by: Sequence[str] = (), normalized: bool = True
) -> DataFrame:
    """Add ``score_rank``: 1 plus the number of rows with a higher ``priority_score``."""
    return with_rank_metrics(
        scored, "priority_score", {"score_rank": RANK_FROM_TOP}, by, normalized
    )


def score(
    df: DataFrame,
    settings: ScoringSettings = DEFAULT_SCORING,
    *,
    by: Sequence[str] = (),
    keep_features: bool | Collection[str] = False,
    percentile: bool = True,
) -> DataFrame:
    """Add ``base_score``, ``boosted_score``, ``priority_score`` and ``score_percentile``.

    Scores are relative to the whole DataFrame, or to the row's group if ``by`` is given.
    Input columns are preserved, and the result is unordered.

    Args:
        keep_features: Scaled standard features to include in the output: True for all, or a collection
            of names. Only included features overwrite input columns of the same name.
        percentile: Set to False to skip a scan when ``score_percentile`` is not needed.
    """
    if isinstance(keep_features, bool):
        keep_features = feature_formulas(df.columns, settings) if keep_features else ()
    features = FeatureSet.build(df, settings, keep_features).scaled(by)
    boosted = features.without_hidden(features.boosted())
    source_columns = {"priority_score": "boosted_score"}
    scored = (
        normalize(boosted, source_columns, by)
        if settings.normalize
        else with_columns(boosted, source_columns)
    )
    return (
        add_score_percentile(scored, by, settings.normalize) if percentile else scored
    )


def score_parts(
    df: DataFrame, weights: Mapping[str, float] | None = None, **settings
) -> DataFrame:
    """Score a DataFrame with the default weights and return it with its features, highest score first.

    ``weights`` override the defaults by name; other keyword arguments are fields of
    :class:`~shelfrank.settings.ScoringSettings`.
    """
    return sort_by_score_desc(
        score(
            df,
            ScoringSettings(**settings).overriding(weights or {}),
            keep_features=True,
        )
    )
