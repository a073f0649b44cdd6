"""DuckDB reference SQL for the evaluation queries."""

from tastemill.plans import common_sql as sql

_CTES = {
    "held_out": sql.select_valid("test_ratings"),
    "simple": sql.baseline_scores("ratings", "held_out"),
    **sql.profiles(),
}


def _error_summary_sql(predictor: str, scored: str, column: str = "prediction") -> str:
    return f"""SELECT '{predictor}' AS predictor, count(*) AS n_rows, coalesce(sum(error), 0) AS sum_error,
                      coalesce(avg(error), 0) AS mae, coalesce(stddev_pop(error), 0) AS std_error
               FROM (SELECT abs(rating - {column}) AS error FROM ({scored}))"""


def _coverage_sql(k: int, rule: str = "cosine") -> str:
    return f"""SELECT {k} AS k, count(*) AS n_rows, count(*) FILTER (n_neighbors > 0) AS n_reached, {sql.MAE} AS mae
               FROM ({sql.weighted_scores("held_out", sql.neighbors(k, rule))})"""


def _fold_errors_sql(fold: int) -> str:
    scored = sql.baseline_scores(
        f"(FROM folded WHERE fold <> {fold})", f"(FROM folded WHERE fold = {fold})"
    )
    return f"""SELECT fold, count(*) AS n_rows, avg(abs(rating - pred_global)) AS mae_global,
                      avg(abs(rating - pred_user)) AS mae_user, avg(abs(rating - pred_item)) AS mae_item,
                      {sql.MAE} AS mae_baseline
               FROM ({scored}) GROUP BY fold"""


ERROR_SUMMARY = sql.with_ctes(
    sql.union_all(
        _error_summary_sql("global", "FROM simple", "pred_global"),
        _error_summary_sql("user_avg", "FROM simple", "pred_user"),
        _error_summary_sql("item_avg", "FROM simple", "pred_item"),
        _error_summary_sql("baseline", "FROM simple"),
        _error_summary_sql(
            "cosine", sql.weighted_scores("held_out", sql.all_raters("cosine"))
        ),
        _error_summary_sql(
            "jaccard", sql.weighted_scores("held_out", sql.all_raters("jaccard"))
        ),
        _error_summary_sql("knn", sql.weighted_scores("held_out", sql.neighbors(10))),
    ),
    **_CTES,
)

MIDPOINT_ERROR = sql.with_ctes(
    "SELECT count(*) AS n_rows, coalesce(avg(abs(rating - (pred_user + pred_item) / 2)), 0) AS mae FROM simple",
    **_CTES,
)

COLD_START_ERRORS = sql.with_ctes(
    f"SELECT known_user, known_item, count(*) AS n_rows, {sql.MAE} AS mae FROM simple GROUP BY ALL",
    **_CTES,
)

_PER_USER_ERRORS = f"""
    SELECT user_id, n, baseline_error, knn_error
    FROM (SELECT user_id, count(*) AS n, {sql.MAE} AS baseline_error FROM simple GROUP BY user_id)
    JOIN (SELECT user_id, {sql.MAE} AS knn_error FROM ({sql.weighted_scores("held_out", sql.neighbors(300))})
          GROUP BY user_id) USING (user_id)"""

ACTIVITY_ERRORS = sql.with_ctes(
    """SELECT coalesce(CAST(pow(2, floor(log2(n_items))) AS BIGINT), 0) AS activity_band, count(*) AS n_users,
              CAST(sum(n) AS BIGINT) AS n_rows, sum(n * baseline_error) / sum(n) AS mae_baseline,
              sum(n * knn_error) / sum(n) AS mae_knn
       FROM user_errors LEFT JOIN users USING (user_id) GROUP BY activity_band""",
    **_CTES,
    user_errors=_PER_USER_ERRORS,
)

PAIRED_TEST = sql.with_ctes(
    """SELECT count(*) AS n_users, count(*) FILTER (gain > 1e-9) AS n_better, count(*) FILTER (gain < -1e-9) AS n_worse,
              count(*) FILTER (abs(gain) <= 1e-9) AS n_tied, avg(gain) AS mean_gain, stddev_samp(gain) AS std_gain,
              mean_gain * sqrt(n_users) / nullif(std_gain, 0) AS t_value
       FROM gains""",
    **_CTES,
    gains=f"SELECT baseline_error - knn_error AS gain FROM ({_PER_USER_ERRORS})",
)

COVERAGE_BY_K = sql.with_ctes(
    sql.union_all(*map(_coverage_sql, (10, 30, 50, 100, 200, 300, 400, 800, 943))),
    **_CTES,
)

COVERAGE_BY_RULE = sql.with_ctes(
    sql.union_all(
        *(
            f"SELECT '{rule}' AS neighbor_rule, * FROM ({_coverage_sql(k, rule)})"
            for rule in sql.NEIGHBOR_RULES
            for k in (10, 300)
        )
    ),
    **_CTES,
)

CROSS_VALIDATION = sql.with_ctes(
    sql.union_all(*map(_fold_errors_sql, range(5))),
    folded=f"SELECT *, CAST((user_id % 5 + item_id % 5 + 10) % 5 AS INT) AS fold FROM ({sql.select_valid('ratings')})",
)

QUARTERLY_BACKTEST = sql.with_ctes(
    f"""SELECT quarter_start, n_train, count(*) AS n_test, count(*) FILTER (user_avg IS NULL) AS n_cold,
               avg(abs(rating - coalesce({sql.denormalize("coalesce(avg_dev, 0)")}, overall_avg))) AS mae
        FROM dated JOIN overall USING (quarter_start) LEFT JOIN means USING (quarter_start, user_id)
        LEFT JOIN devs USING (quarter_start, item_id) GROUP BY quarter_start, n_train""",
    dated=f"""SELECT *, CAST(date_trunc('quarter', {sql.to_utc("rated_at")}) AS DATE) AS quarter_start
              FROM ({sql.select_valid("ratings")}) WHERE rated_at IS NOT NULL""",
    history="""SELECT q.quarter_start, user_id, item_id, rating
               FROM (SELECT DISTINCT quarter_start FROM dated) q JOIN dated d ON d.quarter_start < q.quarter_start""",
    overall="SELECT quarter_start, count(*) AS n_train, avg(rating) AS overall_avg FROM history GROUP BY ALL",
    means=f"SELECT quarter_start, user_id, {sql.MEAN_RATING} AS user_avg FROM history GROUP BY quarter_start, user_id",
    devs=f"""SELECT quarter_start, item_id, avg({sql.DEVIATION}) AS avg_dev
             FROM history JOIN means USING (quarter_start, user_id) GROUP BY ALL""",
)

CALIBRATION = sql.with_ctes(
    f"""SELECT CAST(floor(round(2 * prediction, 9) + 0.5) AS INT) AS half_stars, count(*) AS n_rows,
               avg(prediction) AS avg_prediction, avg(rating) AS avg_rating, {sql.MAE} AS mae,
               sqrt(avg(pow(rating - prediction, 2))) AS rmse
        FROM simple GROUP BY half_stars""",
    **_CTES,
)

RANKING_QUALITY = sql.with_ctes(
    """SELECT user_id, count(*) AS n_items,
              sum(rating / log2(predicted + 1)) FILTER (predicted <= 10)
                  / sum(rating / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
       FROM placed GROUP BY user_id HAVING n_items > 1""",
    **sql.profiles(),
    held_out=sql.select_latest("test_ratings"),
    placed=f"""SELECT *,
                      row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, item_id) AS predicted,
                      row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal
               FROM ({sql.weighted_scores("held_out", sql.neighbors(300))})""",
)
