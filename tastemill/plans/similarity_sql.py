"""DuckDB reference SQL for the similarity and neighbour queries."""

from tastemill.plans import common_sql as sql

COSINE_SIMILARITIES = sql.with_ctes(
    "SELECT user_id, other_id, n_common, cosine AS sim FROM sims WHERE user_id < other_id AND round(cosine, 9) <> 0",
    **sql.profiles(),
)

JACCARD_SIMILARITIES = sql.with_ctes(
    "SELECT user_id, other_id, n_common, n_union, jaccard AS sim FROM sims WHERE user_id < other_id",
    **sql.profiles(),
)

COSINES_ABOVE_THRESHOLD = f"FROM ({COSINE_SIMILARITIES}) WHERE round(sim, 9) >= 0.7"

VIEWING_CLASSES = f"""
    SELECT user_id, min(user_id) OVER equal AS class_id, count(*) OVER equal AS class_size
    FROM (SELECT user_id, list_sort(list(DISTINCT item_id)) AS movies FROM ({sql.select_valid("ratings")}) GROUP BY user_id)
    WINDOW equal AS (PARTITION BY movies)"""

CLASS_JACCARD_SIMILARITIES = sql.with_ctes(
    f"""SELECT DISTINCT least(a.class_id, b.class_id) AS class_id, greatest(a.class_id, b.class_id) AS other_class_id,
                        n_common, n_union, sim
        FROM ({JACCARD_SIMILARITIES}) p JOIN classes a ON a.user_id = p.user_id
        JOIN classes b ON b.user_id = p.other_id""",
    classes=VIEWING_CLASSES,
)

REQUESTED_SIMILARITIES = sql.with_ctes(
    f"""SELECT request_id, user_id, other_id, coalesce(n_common, 0) AS n_common,
               coalesce({sql.snap_to_zero("cosine")}, 0) AS cosine, coalesce(jaccard, 0) AS jaccard
        FROM pair_requests LEFT JOIN sims USING (user_id, other_id)""",
    **sql.profiles(),
)

COSINE_NEIGHBORS = sql.with_ctes(sql.neighbors(10), **sql.profiles())

JACCARD_NEIGHBORS = sql.with_ctes(sql.neighbors(10, "jaccard"), **sql.profiles())

REQUESTED_NEIGHBORS = f"""
    SELECT request_id, user_id, other_id, neighbor_rank, coalesce(sim, 0) AS sim
    FROM pair_requests LEFT JOIN ({COSINE_NEIGHBORS}) USING (user_id, other_id)"""

NEIGHBOR_CHANGES = sql.with_ctes(
    """SELECT user_id, other_id, a.neighbor_rank AS old_rank, b.neighbor_rank AS new_rank,
              a.sim AS old_sim, b.sim AS new_sim
       FROM earlier a FULL JOIN later b USING (user_id, other_id)""",
    earlier=COSINE_NEIGHBORS,
    later=sql.with_ctes(
        sql.neighbors(10), **sql.profiles(sql.select_latest(sql.OLD_AND_NEW_RATINGS))
    ),
)

NEIGHBORS_AFTER_ERASURE = sql.with_ctes(
    """SELECT user_id, other_id, b.neighbor_rank, b.sim, a.neighbor_rank AS old_rank
       FROM later b LEFT JOIN earlier a USING (user_id, other_id)""",
    earlier=COSINE_NEIGHBORS,
    active=f"{sql.select_valid(sql.OLD_AND_NEW_RATINGS)} AND rated_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'",
    staying="FROM ratings SEMI JOIN active USING (user_id)",
    later=sql.with_ctes(
        sql.neighbors(10), **sql.profiles(sql.select_latest("staying"))
    ),
)

SIMILAR_MOVIES = sql.with_ctes(f"FROM ({sql.similar_movies(10)})", **sql.profiles())

_MUTUAL_NEIGHBORS = "SELECT a.* FROM lists a JOIN lists b ON a.user_id = b.other_id AND a.other_id = b.user_id"

NEIGHBOR_DEGREES = sql.with_ctes(
    """SELECT user_id, (SELECT count(*) FROM lists WHERE lists.user_id = users.user_id) AS n_neighbors,
              (SELECT count(*) FROM lists WHERE other_id = users.user_id) AS n_followers,
              (SELECT count(*) FROM mutual WHERE mutual.user_id = users.user_id) AS n_mutual
       FROM users""",
    **sql.profiles(),
    lists=sql.neighbors(10),
    mutual=_MUTUAL_NEIGHBORS,
)

_CONNECTED_COMPONENTS = """WITH RECURSIVE reached(origin, user_id) AS (
                    SELECT user_id, user_id FROM users
                    WHERE user_id NOT IN (SELECT user_id FROM links WHERE other_id < user_id)
                    UNION
                    SELECT origin, other_id FROM reached JOIN links USING (user_id) WHERE other_id > origin)
                SELECT user_id, min(origin) AS community_id FROM reached GROUP BY user_id"""

TASTE_COMMUNITIES = sql.with_ctes(
    "SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size FROM members",
    **sql.profiles(),
    lists=sql.neighbors(10),
    links=f"{_MUTUAL_NEIGHBORS} WHERE a.sim > 0",
    members=_CONNECTED_COMPONENTS,
)

RATING_RINGS = sql.with_ctes(
    """SELECT user_id, n_items AS n_ratings, (SELECT count(*) FROM links WHERE links.user_id = u.user_id) AS n_links,
              first(user_id) OVER (PARTITION BY community_id ORDER BY n_items DESC, user_id) AS representative_id,
              count(*) OVER (PARTITION BY community_id) AS ring_size, user_id <> representative_id AS quarantined
       FROM users u JOIN members USING (user_id)""",
    **sql.profiles(),
    links="FROM sims WHERE user_id <> other_id AND n_common >= 5 AND round(cosine, 9) >= 0.9",
    members=_CONNECTED_COMPONENTS,
)
