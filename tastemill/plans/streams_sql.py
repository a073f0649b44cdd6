"""DuckDB reference SQL for the final output of the streaming queries, computed in batch over the full tables."""

from tastemill.plans import common_sql as sql
from tastemill.plans import recommendation_sql

_VALID_NEW_RATINGS = sql.select_valid("new_ratings")
_ON_TIME_RATINGS = f"{_VALID_NEW_RATINGS} AND {sql.to_utc('received_at')} <= {sql.to_utc('rated_at')} + INTERVAL 7 DAY"

INGESTED_RATINGS = f"""
    SELECT line_id, file_name, user_id, item_id, rating, rated_at
    FROM ({sql.parse_lines("dump_lines", "sep")}) WHERE reason IS NULL"""

LATEST_RATINGS = f"""
    SELECT user_id, item_id, rating, rated_at, first_received_at
    FROM ({sql.select_latest("new_ratings")})
    JOIN (SELECT user_id, item_id, min(received_at) AS first_received_at FROM ({_VALID_NEW_RATINGS}) GROUP BY ALL)
    USING (user_id, item_id)"""

RUNNING_AVERAGES = sql.union_all(
    *(
        f"""SELECT '{kind}' AS kind, {id_expr} AS entity_id, count(*) AS n_ratings, avg(rating) AS avg_rating
            FROM ({_VALID_NEW_RATINGS}) GROUP BY kind, entity_id HAVING count(*) > 0"""
        for kind, id_expr in (("user", "user_id"), ("item", "item_id"), ("global", "0"))
    )
)

LIVE_ITEM_DEVIATIONS = f"""
    SELECT item_id, count(*) AS n_ratings, count(*) FILTER (user_avg IS NULL) AS n_unknown,
           {sql.snap_to_zero(f"avg({sql.DEVIATION})")} AS avg_dev
    FROM ({_VALID_NEW_RATINGS})
    LEFT JOIN (SELECT user_id, {sql.MEAN_RATING} AS user_avg FROM ({sql.select_valid("ratings")}) GROUP BY user_id)
    USING (user_id)
    GROUP BY item_id"""

DAILY_ERRORS = sql.with_ctes(
    f"""SELECT CAST({sql.to_utc("rated_at")} AS DATE) AS rated_day, count(*) AS n_rows,
               count(*) FILTER (NOT known_user) AS n_cold, {sql.MAE} AS mae
        FROM ({sql.baseline_scores("ratings", "counted")}) GROUP BY rated_day""",
    counted=f"SELECT DISTINCT user_id, item_id, rating, rated_at FROM ({_ON_TIME_RATINGS})",
)

TRENDING_MOVIES = sql.with_ctes(
    """SELECT window_start,
              CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_raters DESC, item_id) AS INT) AS chart_rank,
              item_id, n_raters, avg_rating
       FROM figures QUALIFY chart_rank <= 10""",
    figures=f"""SELECT CAST({sql.to_utc("rated_at")} AS DATE) - CAST(age AS INT) AS window_start, item_id,
                       count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
                FROM ({_ON_TIME_RATINGS}), range(7) ages(age) GROUP BY window_start, item_id""",
)

PREDICTION_FEEDBACK = f"""
    SELECT request_id, user_id, item_id, prediction, rating, rated_at
    FROM ({sql.baseline_scores("ratings", "score_requests")}) JOIN ({_VALID_NEW_RATINGS}) USING (user_id, item_id)
    WHERE rated_at >= requested_at AND {sql.to_utc("rated_at")} <= {sql.to_utc("requested_at")} + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_at, rating DESC) = 1"""

SHEET_LISTS = sql.with_ctes(
    recommendation_sql.lists(sql.weighted_scores("candidates", sql.neighbors(10)), 3),
    entries=sql.normalized_entries(sql.select_latest("ratings")),
    sheets=sql.normalized_entries(sql.select_latest("personal_ratings", "rating DESC")),
    users="SELECT DISTINCT user_id, user_avg FROM sheets",
    sims=sql.similarities("sheets", "entries"),
    candidates=recommendation_sql.unseen_candidates_sql(seen="sheets"),
)
