"""Rank large catalogs of electronic components by demand and supply, on Apache Spark."""

from shelfrank.functions.scores import Boost
from shelfrank.operators.features import engineer
from shelfrank.operators.scoring import score, score_parts
from shelfrank.operators.scoring_model import ScoringModel
from shelfrank.operators.validation import validate
from shelfrank.session import start_session
from shelfrank.settings import (
    JOB_VERSION,
    STRATEGIES,
    AlertThresholds,
    RunSettings,
    Sampling,
    ScoringSettings,
)
from shelfrank.sources.inputs import adapt_feed
from shelfrank.sources.tables import open_table
from shelfrank.storage.scratch import stage

__version__ = JOB_VERSION

__all__ = [
    "STRATEGIES",
    "AlertThresholds",
    "Boost",
    "RunSettings",
    "Sampling",
    "ScoringModel",
    "ScoringSettings",
    "adapt_feed",
    "engineer",
    "open_table",
    "score",
    "score_parts",
    "stage",
    "start_session",
    "validate",
]
