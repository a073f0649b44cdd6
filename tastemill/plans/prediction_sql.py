"""DuckDB reference SQL for the prediction queries."""

from tastemill.plans import common_sql as sql

_REQUEST_COLUMNS = "request_id, user_id, item_id"


def _simple_predictions_sql(column: str) -> str:
    return f"SELECT {_REQUEST_COLUMNS}, {column} AS prediction FROM ({sql.baseline_scores('ratings', 'score_requests')})"


def _weighted_predictions_sql(weights: str, columns: str = "prediction") -> str:
    scored = sql.weighted_scores("score_requests", weights)
    return sql.with_ctes(
        f"SELECT {_REQUEST_COLUMNS}, {columns} FROM ({scored})", **sql.profiles()
    )


GLOBAL_MEAN_PREDICTIONS = _simple_predictions_sql("pred_global")
USER_MEAN_PREDICTIONS = _simple_predictions_sql("pred_user")
ITEM_MEAN_PREDICTIONS = _simple_predictions_sql("pred_item")
BASELINE_PREDICTIONS = _simple_predictions_sql("prediction")
COSINE_PREDICTIONS = _weighted_predictions_sql(sql.all_raters("cosine"))
JACCARD_PREDICTIONS = _weighted_predictions_sql(sql.all_raters("jaccard"))
KNN_PREDICTIONS = _weighted_predictions_sql(sql.neighbors(10))
WIDE_KNN_PREDICTIONS = _weighted_predictions_sql(sql.neighbors(300))

WEIGHTED_DEVIATIONS = _weighted_predictions_sql(
    sql.neighbors(300),
    f"n_neighbors, total_weight, {sql.snap_to_zero('weighted_dev')} AS weighted_dev",
)


def _candidate_scores_sql(train: str, pairs: str, columns: str) -> str:
    """Build SQL selecting ``columns`` of ``pairs`` with predictions from four candidate models, indexed by ``place``."""
    baseline_scores = sql.baseline_scores(train, pairs)
    scores_by_predictor = {
        "baseline": baseline_scores,
        "custom": f"SELECT * REPLACE ((pred_user + pred_item) / 2 AS prediction) FROM ({baseline_scores})",
        "item_knn": sql.item_knn_scores(pairs),
        "knn": sql.weighted_scores(pairs, sql.neighbors(300)),
    }
    selects = (
        f"SELECT {index} AS place, '{predictor}' AS predictor, {columns}, prediction FROM ({scored})"
        for index, (predictor, scored) in enumerate(scores_by_predictor.items())
    )
    return sql.with_ctes(
        sql.union_all(*selects), **sql.profiles(sql.select_latest(train))
    )


ITEM_KNN_PREDICTIONS = sql.with_ctes(
    f"SELECT {_REQUEST_COLUMNS}, prediction FROM ({sql.item_knn_scores('score_requests')})",
    **sql.profiles(),
)

BEST_MODEL_PREDICTIONS = sql.with_ctes(
    f"SELECT {_REQUEST_COLUMNS}, predictor, validation_mae, prediction FROM refitted JOIN winner USING (predictor)",
    recent=sql.select_valid("new_ratings"),
    winner=f"""SELECT predictor, {sql.MAE} AS validation_mae
               FROM (FROM ({_candidate_scores_sql("ratings", "recent", "rating")})
                     UNION ALL SELECT 0, 'baseline', NULL, NULL)
               GROUP BY place, predictor ORDER BY round(validation_mae, 9), place LIMIT 1""",
    refitted=_candidate_scores_sql(
        sql.OLD_AND_NEW_RATINGS, "score_requests", _REQUEST_COLUMNS
    ),
)

_CUTOVER_TIMESTAMP = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"

RELEASE_PREDICTIONS = sql.with_ctes(
    f"SELECT predictor, {_REQUEST_COLUMNS}, model_release, prediction FROM scored WHERE predictor <> 'item_knn'",
    early=f"SELECT *, 1 AS model_release FROM score_requests WHERE requested_at < {_CUTOVER_TIMESTAMP}",
    late=f"SELECT *, 2 AS model_release FROM score_requests WHERE requested_at >= {_CUTOVER_TIMESTAMP}",
    arrived=f"FROM ratings UNION ALL SELECT * EXCLUDE (received_at) FROM new_ratings WHERE received_at < {_CUTOVER_TIMESTAMP}",
    scored=sql.union_all(
        _candidate_scores_sql("ratings", "early", f"{_REQUEST_COLUMNS}, model_release"),
        _candidate_scores_sql("arrived", "late", f"{_REQUEST_COLUMNS}, model_release"),
    ),
)

NEIGHBOR_CONTRIBUTIONS = sql.with_ctes(
    """SELECT request_id, other_id, sim, rating AS neighbor_rating,
              sim * dev / sum(abs(sim)) OVER (PARTITION BY request_id) AS contribution
       FROM score_requests q JOIN lists ON lists.user_id = q.user_id
       JOIN entries e ON e.user_id = other_id AND e.item_id = q.item_id""",
    **sql.profiles(),
    lists=sql.neighbors(10),
)
