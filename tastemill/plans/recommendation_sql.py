"""DuckDB reference SQL for the recommendation queries, scoring every user-movie pair by brute force."""

from tastemill.plans import common_sql as sql

LIST_COLUMNS = "user_id, rec_rank, item_id, title, prediction"


def unseen_candidates_sql(users: str = "users", seen: str = "entries") -> str:
    """Build SQL pairing each user with every titled movie they haven't rated."""
    return f"""SELECT user_id, item_id, title FROM {users} CROSS JOIN ({sql.TITLED_MOVIES})
               ANTI JOIN {seen} USING (user_id, item_id)"""


def lists(scored: str, n: int) -> str:
    """Build SQL selecting each user's top ``n`` recommendations from a query of scored candidates."""
    return f"SELECT {LIST_COLUMNS} FROM ({sql.top_n_per_user(scored, n)})"


def request_recommendations_sql(scored: str) -> str:
    """Build SQL selecting the top-N recommendations for each request.

    ``scored`` is a query that scores the ``candidates`` CTE, a cross join of requests and titled movies.
    """
    top_ranked = sql.top_n_per_user("FROM scored", "coalesce(top_n, 3)", "request_id")
    return sql.with_ctes(
        f"SELECT request_id, {LIST_COLUMNS} FROM ({top_ranked})",
        **sql.profiles(),
        candidates=f"SELECT * FROM (SELECT DISTINCT * FROM recommend_requests) CROSS JOIN ({sql.TITLED_MOVIES})",
        scored=scored,
    )


_CTES = {**sql.profiles(), "candidates": unseen_candidates_sql()}
_KNN_SCORES = sql.weighted_scores("candidates", sql.neighbors(10))
_BASELINE_SCORES = sql.baseline_scores("ratings", "candidates")
_RATER_COUNTS = "SELECT item_id, count(*) AS n_raters FROM entries GROUP BY item_id"
_POPULARITY_SCORES = f"SELECT *, coalesce(n_raters, 0) AS prediction FROM candidates LEFT JOIN ({_RATER_COUNTS}) USING (item_id)"

REQUESTED_LISTS = request_recommendations_sql(
    sql.weighted_scores("candidates", sql.neighbors(300))
)

SIMILAR_MOVIE_LISTS = request_recommendations_sql(sql.item_knn_scores("candidates"))

COSINE_LISTS = request_recommendations_sql(
    sql.weighted_scores("candidates", sql.all_raters("cosine"))
)

JACCARD_LISTS = request_recommendations_sql(
    sql.weighted_scores("candidates", sql.all_raters("jaccard"))
)

KNN_LISTS = sql.with_ctes(lists(_KNN_SCORES, 3), **_CTES)

_ARCHIVED_RATINGS = f"SELECT * EXCLUDE (dataset) FROM ({sql.FILE_RATINGS})"
_DELIVERED_RATINGS = f"""SELECT user_id, item_id, rating, rated_at
                 FROM ({sql.parse_lines("dump_lines", "sep")}) WHERE reason IS NULL"""

LISTS_BEFORE_AND_AFTER_DELIVERY = sql.with_ctes(
    """SELECT user_id, item_id, title, a.rec_rank AS old_rank, b.rec_rank AS new_rank,
              a.prediction AS old_prediction, b.prediction AS new_prediction
       FROM earlier a FULL JOIN later b USING (user_id, item_id, title)""",
    movies=sql.SHEET_TITLES,
    earlier=sql.with_ctes(f"FROM ({KNN_LISTS})", ratings=_ARCHIVED_RATINGS),
    later=sql.with_ctes(
        f"FROM ({KNN_LISTS})",
        ratings=sql.union_all(_ARCHIVED_RATINGS, _DELIVERED_RATINGS),
    ),
)

LISTS_BY_PREDICTOR = sql.with_ctes(
    f"""SELECT predictor, request_id, {LIST_COLUMNS}
        FROM ({sql.top_n_per_user("FROM scored", "coalesce(top_n, 3)", "predictor, request_id")})""",
    candidates=f"SELECT * FROM (SELECT DISTINCT * FROM recommend_requests) CROSS JOIN ({sql.TITLED_MOVIES})",
    simple=_BASELINE_SCORES,
    scored="""SELECT 'baseline' AS predictor, * FROM simple
              UNION ALL SELECT 'custom', * REPLACE ((pred_user + pred_item) / 2 AS prediction) FROM simple""",
)

LISTS_WITH_EXPLANATIONS = sql.with_ctes(
    """SELECT user_id, rec_rank, item_id, title, because_item_id, because_title, because_rating, sim
       FROM listed LEFT JOIN reasons USING (user_id, item_id)""",
    **_CTES,
    listed=lists(_KNN_SCORES, 3),
    reasons=f"""SELECT l.user_id, l.item_id, e.item_id AS because_item_id, t.title AS because_title,
                       e.rating AS because_rating, sim
                FROM listed l JOIN entries e ON e.user_id = l.user_id AND e.rating >= 4
                JOIN ({sql.TITLED_MOVIES}) t ON t.item_id = e.item_id
                JOIN ({sql.similar_movies(2**31 - 1)}) s ON s.item_id = l.item_id AND s.other_item_id = e.item_id
                QUALIFY row_number() OVER (PARTITION BY l.user_id, l.item_id ORDER BY neighbor_rank) = 1""",
)

BASELINE_LISTS = sql.with_ctes(lists(_BASELINE_SCORES, 3), **_CTES)

NEW_USER_LISTS = sql.with_ctes(
    lists(sql.weighted_scores("candidates", sql.neighbors(300)), 3),
    combined="""SELECT *, false AS on_sheet FROM ratings
                UNION ALL BY NAME SELECT *, true AS on_sheet FROM personal_ratings""",
    **sql.profiles(
        sql.select_latest("combined", "on_sheet DESC, rated_at DESC NULLS LAST")
    ),
    owners=f"SELECT DISTINCT user_id FROM ({sql.select_valid('personal_ratings')})",
    candidates=unseen_candidates_sql("owners"),
)

MOVIE_AUDIENCES = sql.with_ctes(
    f"""SELECT item_id,
               CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(prediction, 9) DESC, user_id) AS INT)
                   AS audience_rank,
               user_id, prediction
        FROM ({_KNN_SCORES}) WHERE n_neighbors > 0 QUALIFY audience_rank <= 10""",
    **_CTES,
)

EXPOSURE = sql.with_ctes(
    f"""SELECT item_id, coalesce(any_value(n_raters), 0) AS n_raters, count(user_id) AS n_lists,
               count(*) FILTER (rec_rank = 1) AS n_first, avg(prediction) AS avg_prediction
        FROM ({sql.TITLED_MOVIES}) LEFT JOIN ({_RATER_COUNTS}) USING (item_id) LEFT JOIN ({lists(_KNN_SCORES, 3)}) USING (item_id)
        GROUP BY item_id""",
    **_CTES,
)


def _hit_rate_sql(recommender: str, scored: str) -> str:
    return f"""SELECT '{recommender}' AS recommender, count(*) AS n_users,
                      CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits,
                      coalesce(avg(hits / 10), 0) AS precision_at_10, coalesce(avg(hits / n_liked), 0) AS recall_at_10
               FROM (SELECT count(rec_rank) AS hits, count(*) AS n_liked
                     FROM liked LEFT JOIN ({lists(scored, 10)}) USING (user_id, item_id) GROUP BY user_id)"""


HIT_RATES = sql.with_ctes(
    sql.union_all(
        _hit_rate_sql("knn", _KNN_SCORES),
        _hit_rate_sql("baseline", _BASELINE_SCORES),
        _hit_rate_sql("popular", _POPULARITY_SCORES),
    ),
    **_CTES,
    liked=f"""SELECT DISTINCT user_id, item_id FROM ({sql.select_valid("test_ratings")}) JOIN users USING (user_id)
              WHERE rating >= 4""",
)
