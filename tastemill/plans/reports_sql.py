"""DuckDB reference SQL for the report queries."""

from tastemill.plans import common_sql as sql


def _metrics_sql(source: str, **metric_queries: str) -> str:
    """Build SQL returning one row per named scalar subquery over the ``train`` and ``test`` splits of ``source``."""
    selects = (
        f"SELECT '{name}' AS metric, CAST(coalesce(({query}), 0) AS DOUBLE) AS metric_value"
        for name, query in metric_queries.items()
    )
    return sql.with_ctes(
        sql.union_all(*selects),
        loaded=source,
        train="FROM loaded WHERE dataset = 'train'",
        test="FROM loaded WHERE dataset = 'test'",
        **sql.profiles(sql.select_latest("train")),
    )


def _pair_sql(user_id: int, item_id: int) -> str:
    return f"(SELECT CAST({user_id} AS BIGINT) AS user_id, CAST({item_id} AS BIGINT) AS item_id)"


def _simple_prediction_sql(column: str) -> str:
    return f"SELECT {column} FROM ({sql.baseline_scores('train', _pair_sql(1, 1))})"


def _simple_mae_sql(column: str) -> str:
    return f"SELECT avg(abs(rating - {column})) FROM ({sql.baseline_scores('train', 'test')})"


def _similarity_sql(other_id: int, weights: str) -> str:
    return f"SELECT sim FROM ({weights}) WHERE user_id = 1 AND other_id = {other_id}"


def _weighted_prediction_sql(user_id: int, item_id: int, weights: str) -> str:
    return f"SELECT prediction FROM ({sql.weighted_scores(_pair_sql(user_id, item_id), weights)})"


def _weighted_mae_sql(weights: str) -> str:
    return f"SELECT {sql.MAE} FROM ({sql.weighted_scores('test', weights)})"


_AVERAGE_METRICS = {
    "global_avg": _simple_prediction_sql("pred_global"),
    "user_1_avg": _simple_prediction_sql("pred_user"),
    "item_1_avg": _simple_prediction_sql("pred_item"),
    "item_1_avg_dev": _simple_prediction_sql("item_dev"),
    "pred_1_1": _simple_prediction_sql("prediction"),
}
_KNN_SPOT_CHECKS = {
    **{
        f"sim_1_{other_id}": _similarity_sql(other_id, sql.neighbors(10))
        for other_id in (1, 864, 886)
    },
    "pred_1_1": _weighted_prediction_sql(1, 1, sql.neighbors(10)),
}

SIMPLE_PREDICTOR_METRICS = _metrics_sql(
    sql.FILE_RATINGS,
    **_AVERAGE_METRICS,
    mae_global=_simple_mae_sql("pred_global"),
    mae_user=_simple_mae_sql("pred_user"),
    mae_item=_simple_mae_sql("pred_item"),
    mae_baseline=_simple_mae_sql("prediction"),
)

BASELINE_METRICS = _metrics_sql(
    sql.FILE_RATINGS, **_AVERAGE_METRICS, mae=_simple_mae_sql("prediction")
)

PERSONALIZED_METRICS = _metrics_sql(
    sql.FILE_RATINGS,
    uniform_pred_1_1=_simple_prediction_sql("prediction"),
    uniform_mae=_simple_mae_sql("prediction"),
    cosine_sim_1_2=_similarity_sql(2, sql.all_raters("cosine")),
    cosine_pred_1_1=_weighted_prediction_sql(1, 1, sql.all_raters("cosine")),
    cosine_mae=_weighted_mae_sql(sql.all_raters("cosine")),
    jaccard_sim_1_2=_similarity_sql(2, sql.all_raters("jaccard")),
    jaccard_pred_1_1=_weighted_prediction_sql(1, 1, sql.all_raters("jaccard")),
    jaccard_mae=_weighted_mae_sql(sql.all_raters("jaccard")),
)

KNN_METRICS = _metrics_sql(
    sql.FILE_RATINGS,
    **_KNN_SPOT_CHECKS,
    **{
        f"mae_k{k}": _weighted_mae_sql(sql.neighbors(k))
        for k in (10, 30, 50, 100, 200, 300, 400, 800, 943)
    },
)

EXACT_KNN_METRICS = _metrics_sql(
    sql.MATRIX_RATINGS,
    **_KNN_SPOT_CHECKS,
    pred_327_2=_weighted_prediction_sql(327, 2, sql.neighbors(10)),
    mae=_weighted_mae_sql(sql.neighbors(10)),
)

PERSONAL_RECOMMENDATIONS = sql.with_ctes(
    sql.union_all(
        f"""SELECT 'recommendation' AS kind, rec_rank, user_id, item_id, title, prediction
            FROM ({sql.top_n_per_user(sql.weighted_scores("candidates", sql.neighbors(300)), 3)})""",
        f"""SELECT 'probe', 0, user_id, item_id, title, prediction
            FROM ({sql.weighted_scores(_pair_sql(1, 1), sql.neighbors(300))}) LEFT JOIN titles USING (item_id)""",
    ),
    titles=sql.SHEET_TITLES,
    combined=f"FROM ({sql.FILE_RATINGS}) UNION ALL BY NAME FROM ({sql.SHEET_RECORDS})",
    **sql.profiles(
        sql.select_latest(
            "combined", "line_id DESC NULLS LAST, rated_at DESC NULLS LAST"
        )
    ),
    candidates="SELECT CAST(944 AS BIGINT) AS user_id, * FROM titles",
)


def _holdout_error_sql(predictor: str, scored: str) -> str:
    return f"""SELECT '{predictor}' AS predictor, (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
                      {sql.MAE} AS mae
               FROM ({scored})"""


HOLDOUT_ERRORS = sql.with_ctes(
    sql.union_all(
        _holdout_error_sql("baseline", sql.baseline_scores("train", "test")),
        _holdout_error_sql("knn", sql.weighted_scores("test", sql.neighbors(10))),
    ),
    loaded=sql.parse_lines(separator=r"'[\x09-\x0D ]+'", split="regexp_split_to_array"),
    ordered=f"""SELECT *, count(*) OVER (PARTITION BY user_id) AS n_kept,
                       row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, item_id) AS place
                FROM ({sql.select_latest("loaded")})""",
    train="FROM ordered WHERE place <= n_kept - n_kept // 5",
    test="FROM ordered WHERE place > n_kept - n_kept // 5",
    **sql.profiles("FROM train"),
).replace(sql.MIN_RATING, "0.5")
