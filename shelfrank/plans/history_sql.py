"""DuckDB reference queries for the score table and snapshot history jobs."""

from shelfrank.plans import common_sql as sql

_DAY = sql.day("processed_at")

LATEST_SCORES = (
    f"FROM stored_scores WHERE {_DAY} = (SELECT max({_DAY}) FROM stored_scores)"
)

TOP_PARTS = f"""
    SELECT pn, pn_clean, descr, category, priority_score, score_percentile, inventory, source_type,
        processed_at
    {LATEST_SCORES} AND {sql.nan_to_null("priority_score")} > 0
    ORDER BY priority_score DESC, pn, processed_at DESC LIMIT 1000"""

ALIGN_SCORE_TABLES = f"""
    WITH daily AS (
        SELECT *, dense_rank() OVER (ORDER BY score_date DESC) AS age
        FROM (
            SELECT {_DAY} AS score_date, pn, max(priority_score) AS score FROM {sql.STORED_SCORES}
            WHERE processed_at IS NOT NULL AND priority_score IS NOT NULL GROUP BY ALL))
    SELECT pn, a.score AS previous_score, b.score AS current_score, b.score - a.score AS score_change,
        CASE WHEN a.score IS NULL THEN 'new' WHEN b.score IS NULL THEN 'gone' ELSE 'both' END AS presence
    FROM (FROM daily WHERE age = 2) a FULL JOIN (FROM daily WHERE age = 1) b USING (pn)"""

SCORE_HISTORY = f"""
    WITH chosen AS (
        SELECT {_DAY} AS snapshot_date, pn, priority_score, category FROM {sql.STORED_SCORES}
        WHERE processed_at IS NOT NULL AND priority_score IS NOT NULL
        {sql.qualify_first_row("snapshot_date, pn", "processed_at DESC, priority_score DESC, category NULLS LAST")})
    SELECT snapshot_date, pn, priority_score,
        rank() OVER (PARTITION BY snapshot_date ORDER BY priority_score DESC) AS score_rank,
        category, {sql.RUN_TIME} AS created_at
    FROM chosen
    UNION ALL FROM score_snapshots ANTI JOIN chosen USING (snapshot_date)"""

SNAPSHOT_RETENTION = """
    SELECT *, CASE WHEN snapshot_date >= DATE '2024-01-11' THEN 'daily' ELSE 'monthly' END AS kept_as
    FROM score_snapshots WHERE snapshot_date >= DATE '2023-03-01'
    QUALIFY kept_as = 'daily'
        OR snapshot_date = min(snapshot_date) OVER (PARTITION BY date_trunc('month', snapshot_date))"""

_DAILY_MAX_SCORES = """(
    SELECT pn, snapshot_date, max(priority_score) AS score FROM score_snapshots
    WHERE pn IS NOT NULL AND snapshot_date IS NOT NULL AND NOT isnan(priority_score) GROUP BY ALL)"""

SCORE_TRENDS = f"""
    SELECT pn, count(*) AS snapshots, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
        arg_min(score, snapshot_date) AS first_score, arg_max(score, snapshot_date) AS last_score,
        avg(score) AS avg_score,
        CASE WHEN count(*) > 1 THEN regr_slope(score, snapshot_date - DATE '1970-01-01') END AS slope_per_day
    FROM {_DAILY_MAX_SCORES} GROUP BY pn"""

RANK_MOVERS = """
    WITH
        ranks AS (
            SELECT snapshot_date, pn, min(score_rank) AS place FROM score_snapshots
            WHERE snapshot_date IS NOT NULL AND pn IS NOT NULL AND score_rank IS NOT NULL GROUP BY ALL),
        latest AS (FROM ranks QUALIFY snapshot_date = max(snapshot_date) OVER ()),
        earlier AS (
            FROM ranks WHERE snapshot_date <= (SELECT max(snapshot_date) - 7 FROM ranks)
            QUALIFY snapshot_date = max(snapshot_date) OVER ())
    SELECT pn, CASE WHEN earlier.place > latest.place THEN 'up' ELSE 'down' END AS direction,
        earlier.place AS earlier_rank, latest.place AS current_rank, earlier.place - latest.place AS rank_gain
    FROM earlier JOIN latest USING (pn) WHERE rank_gain <> 0
    QUALIFY row_number() OVER (PARTITION BY direction ORDER BY abs(rank_gain) DESC, pn) <= 100"""

BAND_TRANSITIONS = f"""
    SELECT from_band, to_band, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS transition_share
    FROM (
        SELECT CASE WHEN score >= 90 THEN 'high' WHEN score >= 70 THEN 'medium' WHEN score >= 50 THEN 'low'
                WHEN score > 0 THEN 'very_low' ELSE 'unscored' END AS from_band,
            lead(from_band) OVER (PARTITION BY pn ORDER BY snapshot_date) AS to_band
        FROM {_DAILY_MAX_SCORES})
    WHERE to_band IS NOT NULL GROUP BY from_band, to_band"""

SCORE_DRIFT = f"""
    WITH
        scores AS (
            SELECT {_DAY} AS score_date, priority_score, least(greatest(floor(priority_score / 10), 0), 9) AS tenth
            FROM stored_scores WHERE processed_at IS NOT NULL AND NOT isnan(priority_score)),
        days AS (
            SELECT score_date, lag(score_date) OVER (ORDER BY score_date) AS previous_date,
                count(*) AS scored_rows, avg(priority_score) AS mean
            FROM scores GROUP BY score_date),
        shares AS (
            SELECT score_date, previous_date, scored_rows, mean, tenth,
                (count(priority_score) + 0.5e0) / (scored_rows + 5) AS part
            FROM (SELECT *, unnest(range(10)) AS tenth FROM days) LEFT JOIN scores USING (score_date, tenth)
            GROUP BY score_date, previous_date, scored_rows, mean, tenth)
    SELECT b.score_date, b.previous_date, b.scored_rows, b.mean - a.mean AS mean_shift,
        sum((b.part - a.part) * ln(b.part / a.part)) AS stability_index
    FROM shares a JOIN shares b ON a.score_date = b.previous_date AND a.tenth = b.tenth GROUP BY ALL"""
