"""DuckDB reference SQL for the statistics queries."""

from tastemill.plans import common_sql as sql

_VALID_RATINGS = sql.select_valid("ratings")

GLOBAL_AVERAGE = f"SELECT count(*) AS n_ratings, coalesce(avg(rating), 0) AS avg_rating FROM ({_VALID_RATINGS})"

USER_AVERAGES = f"""
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, stddev_pop(rating) AS std_rating
    FROM ({_VALID_RATINGS}) GROUP BY user_id"""

ITEM_AVERAGES = f"SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ({_VALID_RATINGS}) GROUP BY item_id"

DEVIATIONS = f"SELECT user_id, item_id, rating, user_avg, dev FROM ({sql.with_deviations(_VALID_RATINGS)})"

ITEM_DEVIATIONS = f"""
    SELECT item_id, count(*) AS n_ratings, {sql.snap_to_zero("avg(dev)")} AS avg_dev
    FROM ({sql.with_deviations(_VALID_RATINGS)}) GROUP BY item_id"""

UNIT_DEVIATIONS = f"SELECT user_id, item_id, dev, user_norm, unit_dev FROM ({sql.normalized_entries(sql.select_latest('ratings'))})"

TOP_RATED_MOVIES = sql.with_ctes(
    """SELECT CAST(row_number() OVER (ORDER BY round(avg_dev, 9) DESC, item_id) AS INT) AS chart_rank, *
       FROM figures WHERE n_raters >= 20 QUALIFY chart_rank <= 100""",
    figures=f"""SELECT item_id, title, count(*) AS n_raters, avg(rating) AS avg_rating,
                       {sql.snap_to_zero("avg(dev)")} AS avg_dev
                FROM ({sql.with_deviations(sql.select_latest("ratings"))}) JOIN ({sql.TITLED_MOVIES}) USING (item_id)
                GROUP BY item_id, title""",
)

REFRESHED_BASELINE = sql.with_ctes(
    sql.union_all(
        """SELECT 'global' AS kind, CAST(0 AS BIGINT) AS entity_id, count(*) AS n_ratings,
                  coalesce(avg(rating), 0) AS avg_rating, CAST(NULL AS DOUBLE) AS avg_dev FROM fitted""",
        "SELECT 'user', user_id, count(*), avg(rating), NULL FROM fitted GROUP BY user_id",
        f"SELECT 'item', item_id, count(*), avg(rating), {sql.snap_to_zero('avg(dev)')} FROM fitted GROUP BY item_id",
    ),
    fitted=sql.with_deviations(sql.select_valid(sql.OLD_AND_NEW_RATINGS)),
)


def _point_in_time_aggregate_sql(agg_expr: str, condition: str = "true") -> str:
    return f"(SELECT {agg_expr} FROM counted c WHERE {condition} AND c.known_from < epoch_us(q.requested_at))"


AVERAGES_AT_REQUEST_TIME = sql.with_ctes(
    f"""SELECT request_id, user_id, item_id,
               n_known, global_avg, n_user, coalesce(user_avg, global_avg) AS user_avg,
               n_item, coalesce(item_avg, global_avg) AS item_avg
        FROM (SELECT *, {_point_in_time_aggregate_sql("count(*)")} AS n_known, coalesce({_point_in_time_aggregate_sql("avg(rating)")}, 0) AS global_avg,
                     {_point_in_time_aggregate_sql("count(*)", "c.user_id = q.user_id")} AS n_user,
                     {_point_in_time_aggregate_sql("avg(rating)", "c.user_id = q.user_id")} AS user_avg,
                     {_point_in_time_aggregate_sql("count(*)", "c.item_id = q.item_id")} AS n_item,
                     {_point_in_time_aggregate_sql("avg(rating)", "c.item_id = q.item_id")} AS item_avg
              FROM score_requests q)""",
    counted=sql.union_all(
        f"SELECT user_id, item_id, rating, {1 - 2**63} AS known_from FROM ({sql.select_valid('ratings')})",
        f"SELECT user_id, item_id, rating, epoch_us(received_at) FROM ({sql.select_valid('new_ratings')})",
    ),
)
