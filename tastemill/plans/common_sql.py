"""Shared SQL fragments for the DuckDB reference queries, written for clarity rather than scale.

Most functions return a single SELECT over named tables. :func:`with_ctes` combines these as CTEs in a WITH clause.
"""

from __future__ import annotations

# The minimum rating, tagged with a SQL comment so that queries can be rewritten for another rating scale.
MIN_RATING = "1 /* lowest */"
IS_VALID_RATING = f"rating BETWEEN {MIN_RATING} AND 5 AND NOT isnan(rating)"
DEVIATION = f"""CASE WHEN rating > user_avg THEN (rating - user_avg) / (5 - user_avg)
                     WHEN rating < user_avg THEN (rating - user_avg) / (user_avg - {MIN_RATING}) ELSE 0 END"""
MEAN_RATING = (
    "CASE WHEN min(rating) = max(rating) THEN min(rating) ELSE avg(rating) END"
)
MAE = "coalesce(avg(abs(rating - prediction)), 0)"
OLD_AND_NEW_RATINGS = (
    "(FROM ratings UNION ALL SELECT * EXCLUDE (received_at) FROM new_ratings)"
)
TITLED_MOVIES = "SELECT item_id, title FROM movies WHERE title IS NOT NULL"

# Maps each neighbour rule to (similarity column, sort key, filter condition on the sort key).
NEIGHBOR_RULES = {
    "cosine": ("cosine", "round(cosine, 9)", "<> 0"),
    "positive_cosine": ("cosine", "round(cosine, 9)", "> 0"),
    "jaccard": ("jaccard", "jaccard", "> 0"),
}


def with_ctes(query: str, /, **ctes: str) -> str:
    """Prefix ``query`` with named CTEs, each of which can reference the preceding ones."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
        + "\n"
        + query
    )


def union_all(*queries: str) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"SELECT * FROM ({query})" for query in queries)


def denormalize(deviation: str) -> str:
    """Convert a normalized deviation from ``user_avg`` into a predicted rating."""
    return f"user_avg + ({deviation}) * CASE WHEN ({deviation}) > 0 THEN 5 - user_avg ELSE user_avg - {MIN_RATING} END"


def snap_to_zero(value: str) -> str:
    """Replace ``value`` with 0 if it is within floating-point tolerance of zero."""
    return f"CASE WHEN abs({value}) < 1e-12 THEN 0 ELSE {value} END"


def to_utc(timestamp: str) -> str:
    """Convert ``timestamp`` to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def select_valid(table: str) -> str:
    """Select rows with non-null user and item ids and a rating in the valid range."""
    return f"SELECT * FROM {table} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {IS_VALID_RATING}"


def select_latest(
    table: str,
    order_by: str = "rated_at DESC NULLS LAST",
    key: str = "user_id, item_id",
) -> str:
    """Select the latest valid row per key."""
    return f"{select_valid(table)} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}, rating DESC) = 1"


def with_deviations(ratings_sql: str) -> str:
    """Add ``user_avg``, ``n_items`` and ``dev`` columns to a ratings query."""
    return with_ctes(
        f"SELECT *, {DEVIATION} AS dev FROM rated JOIN means USING (user_id)",
        rated=ratings_sql,
        means=f"SELECT user_id, {MEAN_RATING} AS user_avg, count(*) AS n_items FROM rated GROUP BY user_id",
    )


def baseline_scores(train_table: str, pairs_table: str) -> str:
    """Score ``pairs_table`` with the four baseline predictors fitted on ``train_table``."""
    return with_ctes(
        f"""SELECT p.*, user_avg IS NOT NULL AS known_user, item_avg IS NOT NULL AS known_item, pred_global,
                   coalesce(user_avg, pred_global) AS pred_user, coalesce(item_avg, pred_global) AS pred_item,
                   coalesce(avg_dev, 0) AS item_dev,
                   coalesce({denormalize("coalesce(avg_dev, 0)")}, pred_global) AS prediction
            FROM {pairs_table} p LEFT JOIN per_user USING (user_id) LEFT JOIN per_item USING (item_id), overall""",
        fitted=with_deviations(select_valid(train_table)),
        overall="SELECT coalesce(avg(rating), 0) AS pred_global FROM fitted",
        per_user="SELECT DISTINCT user_id, user_avg FROM fitted",
        per_item="SELECT item_id, avg(rating) AS item_avg, avg(dev) AS avg_dev FROM fitted GROUP BY item_id",
    )


def normalized_entries(latest_ratings_sql: str) -> str:
    """Add ``dev``, ``user_norm`` and ``unit_dev`` columns to a query of the latest ratings."""
    return f"""SELECT *, sqrt(sum(dev * dev) OVER (PARTITION BY user_id)) AS user_norm,
                      CASE WHEN user_norm > 0 THEN dev / user_norm ELSE 0 END AS unit_dev
               FROM ({with_deviations(latest_ratings_sql)})"""


def similarities(left_table: str = "entries", right_table: str = "entries") -> str:
    """Compute cosine and Jaccard similarity for users who share a movie, in both directions and including self-pairs."""
    return f"""SELECT a.user_id, b.user_id AS other_id, count(*) AS n_common,
                      a.n_items + b.n_items - count(*) AS n_union,
                      sum(a.unit_dev * b.unit_dev) AS cosine, n_common / n_union AS jaccard
               FROM {left_table} a JOIN {right_table} b USING (item_id) GROUP BY a.user_id, b.user_id, a.n_items, b.n_items"""


def profiles(latest_ratings_sql: str = select_latest("ratings")) -> dict[str, str]:
    """Return the ``entries``, ``users`` and ``sims`` CTEs for a query of the latest ratings."""
    return {
        "entries": normalized_entries(latest_ratings_sql),
        "users": "SELECT DISTINCT user_id, user_avg, n_items FROM entries",
        "sims": similarities(),
    }


def neighbors(k: int, rule: str = "cosine") -> str:
    """Select each user's ``k`` nearest neighbours from the ``sims`` CTE."""
    sim_col, sort_key, condition = NEIGHBOR_RULES[rule]
    return f"""SELECT user_id, other_id,
                      CAST(row_number() OVER (PARTITION BY user_id ORDER BY {sort_key} DESC, other_id) AS INT)
                          AS neighbor_rank,
                      {sim_col} AS sim
               FROM sims WHERE user_id <> other_id AND {sort_key} {condition} QUALIFY neighbor_rank <= {k}"""


def all_raters(rule: str) -> str:
    """Select all neighbours that satisfy ``rule``, including self-pairs."""
    sim_col, sort_key, condition = NEIGHBOR_RULES[rule]
    return f"SELECT user_id, other_id, {sim_col} AS sim FROM sims WHERE {sort_key} {condition}"


def similar_movies(k: int) -> str:
    """Select each movie's ``k`` most similar movies, computed from the ``entries`` CTE."""
    return with_ctes(
        f"""SELECT item_id, other_item_id,
                   CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(sim, 9) DESC, other_item_id) AS INT)
                       AS neighbor_rank,
                   n_common, sim
            FROM movie_sims WHERE n_common >= 3 AND round(sim, 9) > 0 QUALIFY neighbor_rank <= {k}""",
        vectors="SELECT *, sqrt(sum(dev * dev) OVER (PARTITION BY item_id)) AS norm FROM entries QUALIFY norm > 0",
        movie_sims="""SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common,
                             sum(a.dev / a.norm * b.dev / b.norm) AS sim
                      FROM vectors a JOIN vectors b ON a.user_id = b.user_id AND a.item_id <> b.item_id
                      GROUP BY a.item_id, b.item_id""",
    )


def weighted_scores(pairs_table: str, neighbors_sql: str) -> str:
    """Add predictions and supporting statistics to ``pairs_table``, using the neighbours from ``neighbors_sql``."""
    return with_ctes(
        f"""SELECT p.*, coalesce(n, 0) AS n_neighbors, coalesce(weight, 0) AS total_weight,
                   coalesce(pull / weight, 0) AS weighted_dev,
                   coalesce({denormalize("coalesce(pull / weight, 0)")}, (SELECT avg(rating) FROM entries), 0) AS prediction
            FROM {pairs_table} p LEFT JOIN users USING (user_id) LEFT JOIN votes USING (user_id, item_id)""",
        votes=f"""SELECT q.user_id, q.item_id, count(*) AS n, sum(abs(sim)) AS weight, sum(sim * dev) AS pull
                  FROM (SELECT DISTINCT user_id, item_id FROM {pairs_table}) q
                  JOIN entries e ON e.item_id = q.item_id
                  JOIN ({neighbors_sql}) w ON w.user_id = q.user_id AND w.other_id = e.user_id
                  GROUP BY q.user_id, q.item_id""",
    )


def item_knn_scores(pairs_table: str) -> str:
    """Score ``pairs_table`` with item-based kNN, using the user's deviations on the 30 most similar movies."""
    return with_ctes(
        f"""SELECT p.*, coalesce({denormalize("coalesce(dev, 0)")}, (SELECT avg(rating) FROM entries), 0) AS prediction
            FROM {pairs_table} p LEFT JOIN users USING (user_id) LEFT JOIN votes USING (user_id, item_id)""",
        votes=f"""SELECT q.user_id, q.item_id, sum(sim * dev) / sum(sim) AS dev
                  FROM (SELECT DISTINCT user_id, item_id FROM {pairs_table}) q
                  JOIN ({similar_movies(30)}) s ON s.item_id = q.item_id
                  JOIN entries e ON e.user_id = q.user_id AND e.item_id = other_item_id GROUP BY ALL""",
    )


def top_n_per_user(predictions_sql: str, n: int | str, key: str = "user_id") -> str:
    """Select the top ``n`` rows per key by prediction, with their ``rec_rank``."""
    rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY round(prediction, 9) DESC, item_id)"
    return f"SELECT *, CAST({rank_expr} AS INT) AS rec_rank FROM ({predictions_sql}) QUALIFY rec_rank <= {n}"


def trim_field(field: str) -> str:
    """Strip leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return rf"regexp_replace({field}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def try_cast_field(field: str, pattern: str, sql_type: str) -> str:
    """Cast the trimmed field to ``sql_type``, yielding null if it does not match ``pattern`` or the cast fails."""
    trimmed = trim_field(field)
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {sql_type}) END"


def as_id(field: str) -> str:
    """Parse the field as a 64-bit integer."""
    return try_cast_field(field, "[+-]?[0-9]+", "BIGINT")


def as_decimal(field: str) -> str:
    """Parse the field as a number in plain decimal notation."""
    return try_cast_field(field, "[+-]?[0-9]+([.][0-9]+)?", "DOUBLE")


def parse_lines(
    table: str = "rating_lines", separator: str = "chr(9)", split: str = "string_split"
) -> str:
    """Parse raw lines into typed columns, with a rejection ``reason`` for invalid lines."""
    return with_ctes(
        f"""SELECT * EXCLUDE (fields),
                  CASE WHEN user_id IS NULL THEN 'not_data' WHEN len(fields) < 3 THEN 'missing_field'
                       WHEN item_id IS NULL THEN 'bad_item' WHEN rating IS NULL THEN 'bad_rating'
                       WHEN rating NOT BETWEEN {MIN_RATING} AND 5 THEN 'off_scale' END AS reason
           FROM typed_lines""",
        split_lines=f"""SELECT *, CASE WHEN {separator} = '' THEN [raw_line]
                                       ELSE {split}(raw_line, {separator}) END AS fields
                        FROM {table}""",
        typed_lines=f"""SELECT *, {as_id("fields[1]")} AS user_id, {as_id("fields[2]")} AS item_id,
                               {as_decimal("fields[3]")} AS rating,
                               to_timestamp({try_cast_field("fields[4]", "[0-9]{1,10}", "BIGINT")}) AS rated_at
                        FROM split_lines""",
    )


CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _extract_csv_field(index: int) -> str:
    field = f"regexp_extract(raw_line || ',,,', '^{CSV_FIELD},{CSV_FIELD},{CSV_FIELD},', {index})"
    return f"""replace(regexp_replace({field}, '^"|"$', '', 'g'), '""', '"')"""


SHEET_RECORDS = f"""SELECT line_id, {as_id(_extract_csv_field(1))} AS item_id, {trim_field(_extract_csv_field(2))} AS title,
                           {as_decimal(_extract_csv_field(3))} AS rating, CAST(944 AS BIGINT) AS user_id
                    FROM personal_lines WHERE regexp_full_match(raw_line, '{CSV_FIELD}(,{CSV_FIELD})*')"""
SHEET_TITLES = f"""SELECT item_id, arg_max(title, line_id) AS title FROM ({SHEET_RECORDS})
                   WHERE item_id IS NOT NULL AND title <> '' GROUP BY item_id"""
FILE_RATINGS = f"SELECT dataset, user_id, item_id, rating, rated_at FROM ({parse_lines()}) WHERE reason IS NULL"
MATRIX_RATINGS = select_latest(
    f"({FILE_RATINGS} AND user_id BETWEEN 1 AND 10000000000 AND item_id BETWEEN 1 AND 10000000000)",
    key="dataset, user_id, item_id",
)
