"""A short tour of the scoring API on sample components. Run it with ``python -m examples.tour``."""

from pyspark.sql import SparkSession

from shelfrank import (
    Boost,
    ScoringModel,
    ScoringSettings,
    score,
    score_parts,
    start_session,
)
from shelfrank.operators.explaining import explain_scores
from shelfrank.operators.strategies import add_consensus_score, add_strategy_scores

SAMPLE_COMPONENTS_SQL = """
    SELECT * FROM VALUES
        ('RELAY-12V', 2400, 0, 5, 310, 'Authorized', 1.85D),
        ('DIODE-1A', 90000, 2, 3000, 1250, 'Authorized', 0.03D),
        ('SENSOR-T9', 35, 6, 1, 88, 'Broker', 7.40D),
        ('FPGA-40K', 0, 26, 1, 640, 'Authorized', 58.00D),
        ('HEADER-2X8', 700, NULL, 250, 12, 'Other', 0.21D)
    AS components (pn, inventory, leadtime_weeks, moq, demand_all_time, source_type, first_price)"""


def run_tour(spark: SparkSession) -> None:
    """Run each scoring example and print its result."""
    parts_df = spark.sql(SAMPLE_COMPONENTS_SQL)

    print("Default scores, best first")
    score_parts(parts_df).select("pn", "priority_score", "score_percentile").show()

    print("Why each component scores as it does")
    explain_scores(parts_df).select(
        "pn", "demand_term", "availability_term", "zeroed", "boosts"
    ).show(truncate=False)

    print("The three standard strategies and their average")
    add_consensus_score(add_strategy_scores(parts_df)).drop(
        *parts_df.columns[1:]
    ).show()

    print("A feature and a business rule of one's own")
    custom_settings = ScoringSettings(
        extra_features={"is_premium": "int(first_price > 5)"},
        boosts=(Boost("broker", "source_type = 'Broker'", 0.8),),
    )
    score(parts_df, custom_settings.overriding({"is_premium": 0.3})).select(
        "pn", "is_premium", "priority_score"
    ).show()

    print("A restocked component, scored on the scale of the others")
    restocked_df = parts_df.filter("inventory = 0").replace(0, 500, "inventory")
    ScoringModel.fit(parts_df).score(restocked_df).select(
        "pn", "inventory", "priority_score"
    ).show()


if __name__ == "__main__":
    session = start_session("local[*]", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    run_tour(session)
