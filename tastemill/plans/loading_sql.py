"""DuckDB reference SQL for the loading queries."""

from tastemill.plans import common_sql as sql

FILE_RATINGS = sql.FILE_RATINGS

REJECTED_LINES = f"SELECT line_id, dataset, reason FROM ({sql.parse_lines()}) WHERE reason IS NOT NULL"

DUMP_LINE_COUNTS = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (reason IS NULL) AS n_accepted,
           count(*) FILTER (reason = 'not_data') AS n_skipped, count(*) FILTER (reason <> 'not_data') AS n_rejected,
           avg(rating) FILTER (reason IS NULL) AS avg_rating
    FROM ({sql.parse_lines("dump_lines", "sep")}) GROUP BY file_name"""

MATRIX_CELLS = f"SELECT dataset, user_id - 1 AS row_index, item_id - 1 AS col_index, rating FROM ({sql.MATRIX_RATINGS})"

SHEET_RATINGS = f"SELECT user_id, item_id, rating FROM ({sql.select_valid(f'({sql.SHEET_RECORDS})')})"

SHEET_TITLES = sql.SHEET_TITLES

RATINGS_WITH_PERSONAL = sql.union_all(
    f"SELECT user_id, item_id, rating, 'ratings' AS origin FROM ({sql.select_valid('ratings')})",
    f"SELECT user_id, item_id, rating, 'personal' AS origin FROM ({sql.select_valid('personal_ratings')})",
)


def _audit_sql(table: str) -> str:
    return sql.with_ctes(
        f"""SELECT '{table}' AS table_name, n_rows, n_null_id, n_rows - n_null_id - n_valid AS n_bad_rating, good.*
            FROM every_row, good""",
        usable=sql.select_valid(table),
        every_row=f"""SELECT count(*) AS n_rows, count(*) FILTER (user_id IS NULL OR item_id IS NULL) AS n_null_id
                      FROM {table}""",
        good="""SELECT count(*) AS n_valid, count(DISTINCT (user_id, item_id)) AS n_pairs,
                       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
                       count(DISTINCT item_id) FILTER (title IS NULL) AS n_untitled,
                       max(user_id) AS max_user_id, max(item_id) AS max_item_id,
                       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM usable GROUP BY user_id))
                           AS top_user_rows
                FROM usable LEFT JOIN movies USING (item_id)""",
    )


RATINGS_AUDIT = sql.union_all(
    *map(_audit_sql, ("ratings", "test_ratings", "new_ratings"))
)

MERGED_RATINGS = sql.select_latest(sql.OLD_AND_NEW_RATINGS)


def _dense_ids_sql(key: str) -> str:
    return f"SELECT {key}, row_number() OVER (ORDER BY min(turn), {key}) AS dense_{key} FROM counted GROUP BY {key}"


REINDEXED_RATINGS = sql.with_ctes(
    f"""SELECT table_name, user_id, item_id, rating, dense_user_id, dense_item_id
        FROM counted JOIN ({_dense_ids_sql("user_id")}) USING (user_id) JOIN ({_dense_ids_sql("item_id")}) USING (item_id)""",
    counted=sql.union_all(
        *(
            f"SELECT {table_index} AS turn, '{table}' AS table_name, user_id, item_id, rating FROM ({sql.select_valid(table)})"
            for table_index, table in enumerate(
                ("ratings", "test_ratings", "new_ratings")
            )
        )
    ),
)
