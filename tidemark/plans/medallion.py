"""Queries over the Bronze tables (``api_users``, ``api_posts``, ``api_comments``).

Silver and Gold are defined in :mod:`tidemark.operators.medallion`; the
functions here read the Bronze tables of a data folder and return Silver,
Gold and the audits around them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tidemark.functions.text import word_count
from tidemark.functions.time import parse_iso_instant, utc_date
from tidemark.operators import medallion as m
from tidemark.session import work_dir
from tidemark.sources.sinks import write_parquet
from tidemark.sources.tables import API_COMMENTS, API_POSTS, API_USERS, read_table, table_path


def bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bronze users, posts and comments of ``data_dir``."""
    return (
        read_table(spark, data_dir, API_USERS),
        read_table(spark, data_dir, API_POSTS),
        read_table(spark, data_dir, API_COMMENTS),
    )


def ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined, counted and ranked posts (before the empty-text filter) of the Bronze tables."""
    return m.ranked_posts(*bronze(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows (ungated) of the Bronze tables in ``data_dir``."""
    return m.silver_projection(ranked(spark, data_dir))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the Bronze Parquet tables: rows and distinct ids per table.

    Each scan reads only the ``id`` column; counts are map-side combined.
    """
    parts = [
        read_table(spark, data_dir, table).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
        )
        for table in (API_USERS, API_POSTS, API_COMMENTS)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def flatten_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Bronze user's id with its company name lifted to a flat column."""
    return m.flatten_company(read_table(spark, data_dir, API_USERS)).select("id", "company_name")


def join_posts_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze posts with their author's name, email and company; posts without an author drop out."""
    users = read_table(spark, data_dir, API_USERS)
    posts = read_table(spark, data_dir, API_POSTS).select("id", "userId", "title", "body")
    return m.join_posts_users(posts, users)


def comments_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze comments counted per non-null post id."""
    return m.comments_per_post(read_table(spark, data_dir, API_COMMENTS))


def join_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze post with its comment count, 0 when nobody commented."""
    posts = read_table(spark, data_dir, API_POSTS).select("id")
    counts = m.comments_per_post(read_table(spark, data_dir, API_COMMENTS))
    return m.join_comment_counts(posts, counts).select("id", "comment_count")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and body word counts of every Bronze post."""
    posts = read_table(spark, data_dir, API_POSTS)
    return posts.select("id", word_count("title").alias("title_word_count"), word_count("body").alias("body_word_count"))


def user_post_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined posts with their dense rank by body words within the author (ranked from the posts)."""
    users = read_table(spark, data_dir, API_USERS)
    posts = read_table(spark, data_dir, API_POSTS).select("id", "userId", word_count("body").alias("body_word_count"))
    joined = m.join_posts_users(posts, users)
    ranks = m.length_ranks(posts.where(F.col("userId").isNotNull()))
    return m.attach_ranks(joined, ranks).select("id", "userId", "body_word_count", "user_post_rank")


def non_empty_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked joined posts whose title and body are present and non-empty (ranks not recomputed)."""
    users = read_table(spark, data_dir, API_USERS)
    posts = m.slim_posts(read_table(spark, data_dir, API_POSTS))
    joined = m.join_posts_users(posts, users)
    ranks = m.length_ranks(posts.where(F.col("userId").isNotNull()))
    return m.attach_ranks(joined, ranks).where("keep").select(
        "id", "userId", "title", "body_word_count", "user_post_rank"
    )


def silver_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with their nine columns, before the publishing gates."""
    return silver(spark, data_dir)


def gate_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rows per required Silver column (0 when clean)."""
    return m.null_gate_rows(m.gate_counts(silver(spark, data_dir)))


def gate_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose comment_count is null or negative."""
    return m.gate_counts(silver(spark, data_dir)).select(
        F.col("negative_comment_count").cast("bigint").alias("violating_rows")
    )


def publish_silver(silver_df: DataFrame, path: str) -> int:
    """Gate Silver, then replace the table at ``path``; return rows written.

    Silver is persisted so the gate aggregate and the write share one
    computation; a failed gate raises before anything is written.
    """
    silver_df = silver_df.persist()
    try:
        m.check_gates(silver_df)
        return write_parquet(silver_df, path)
    finally:
        silver_df.unpersist()


def publish_gold(spark: SparkSession, silver_path: str, gold_path: str) -> int:
    """Build Gold from the published Silver table and replace the Gold table."""
    return write_parquet(m.gold_summary(spark.read.parquet(silver_path)), gold_path)


def build_silver_and_gold(spark: SparkSession, users: DataFrame, posts: DataFrame, comments: DataFrame,
                          silver_path: str, gold_path: str) -> dict[str, int]:
    """Gate and publish Silver, then Gold from it; returns rows written per table."""
    silver_rows = publish_silver(m.build_silver(users, posts, comments), silver_path)
    gold_rows = publish_gold(spark, silver_path, gold_path)
    return {"silver_enriched_posts": silver_rows, "gold_user_summary": gold_rows}


def _published(spark: SparkSession, data_dir: str, name: str) -> tuple[dict[str, int], str, str]:
    out = work_dir(spark, name)
    silver_path, gold_path = os.path.join(out, "silver", "enriched_posts"), os.path.join(out, "gold", "user_summary")
    counts = build_silver_and_gold(spark, *bronze(spark, data_dir), silver_path, gold_path)
    return counts, silver_path, gold_path


def silver_enriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate and write Silver; return the written table."""
    _, silver_path, _ = _published(spark, data_dir, "silver_enriched_posts")
    return spark.read.parquet(silver_path)


def gold_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate and write Silver, write Gold from it; return the written Gold table."""
    _, _, gold_path = _published(spark, data_dir, "gold_user_summary")
    return spark.read.parquet(gold_path)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and Gold as Snappy Parquet tables; one row per table with rows written."""
    counts, _, _ = _published(spark, data_dir, "parquet_sink")
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_written bigint")


def missing_bronze_tables(spark: SparkSession, paths: dict[str, str]) -> list[str]:
    """Names of Bronze tables whose location cannot be read (all are checked)."""
    missing = []
    for name, path in paths.items():
        try:
            spark.read.parquet(path).schema
        except AnalysisException:
            missing.append(name)
    return missing


def rebuild_from_bronze(spark: SparkSession, bronze_paths: dict[str, str], silver_path: str, gold_path: str) -> dict[str, int]:
    """Rebuild Silver and Gold from existing Bronze tables, without fetching.

    ``bronze_paths`` maps ``users``, ``posts`` and ``comments`` to table locations.
    Fails before writing anything, naming every missing table at once.
    """
    missing = missing_bronze_tables(spark, bronze_paths)
    if missing:
        raise FileNotFoundError("Missing Bronze tables: " + ", ".join(f"{n} ({bronze_paths[n]})" for n in missing))
    users, posts, comments = (spark.read.parquet(bronze_paths[n]) for n in ("users", "posts", "comments"))
    return build_silver_and_gold(spark, users, posts, comments, silver_path, gold_path)


def medallion_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver and Gold from the Bronze tables of ``data_dir``; return Gold."""
    out = work_dir(spark, "medallion_rebuild")
    paths = {
        "users": table_path(data_dir, API_USERS),
        "posts": table_path(data_dir, API_POSTS),
        "comments": table_path(data_dir, API_COMMENTS),
    }
    gold_path = os.path.join(out, "gold", "user_summary")
    rebuild_from_bronze(spark, paths, os.path.join(out, "silver", "enriched_posts"), gold_path)
    return spark.read.parquet(gold_path)


def duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids on several rows: rows, distinct row versions, distinct names."""
    users = read_table(spark, data_dir, API_USERS)
    whole_row = F.struct(*[F.col(c) for c in users.columns])
    return (
        users.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole_row).alias("versions"),
            F.count_distinct("name").alias("names"),
        )
        .where(F.col("rows") >= 2)
    )


def shared_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by two or more distinct user ids, with those ids sorted."""
    ids = read_table(spark, data_dir, API_USERS).where(F.col("name").isNotNull()).select("name", "id").distinct()
    return (
        ids.groupBy("name")
        .agg(F.count(F.lit(1)).alias("user_ids"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("user_ids") >= 2)
    )


def orphan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts the author join drops: null author id or an id no user has."""
    posts = read_table(spark, data_dir, API_POSTS).select("id", "userId")
    user_ids = read_table(spark, data_dir, API_USERS).select(F.col("id").alias("author_id")).distinct()
    orphans = posts.join(user_ids, F.col("userId") == F.col("author_id"), "left_anti")
    return orphans.select(
        "id", "userId",
        F.when(F.col("userId").isNull(), F.lit("null author")).otherwise(F.lit("unknown author")).alias("reason"),
    )


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments no post receives (null or unknown postId), counted per postId."""
    comments = read_table(spark, data_dir, API_COMMENTS).select("postId")
    post_ids = read_table(spark, data_dir, API_POSTS).select(F.col("id").alias("post_id")).distinct()
    orphans = comments.join(post_ids, F.col("postId") == F.col("post_id"), "left_anti")
    return orphans.groupBy("postId").agg(F.count(F.lit(1)).alias("comments"))


def ingest_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per entity and UTC day of ingestion."""
    parts = []
    for entity, table in (("users", API_USERS), ("posts", API_POSTS), ("comments", API_COMMENTS)):
        t = read_table(spark, data_dir, table)
        parts.append(t.select(F.lit(entity).alias("entity"), "id", utc_date(parse_iso_instant(F.col("ingested_at"))).alias("ingest_day")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("entity", "ingest_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
    )


def comment_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How comments spread over Silver posts: posts per comment count."""
    return silver(spark, data_dir).groupBy("comment_count").agg(F.count(F.lit(1)).alias("posts"))


def posts_without_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author name: Silver posts that drew no comment, next to all its Silver posts."""
    per_name = silver(spark, data_dir).groupBy("user_name").agg(
        F.count_if(F.col("comment_count") == 0).alias("uncommented_posts"),
        F.count(F.lit(1)).alias("total_posts"),
    )
    return per_name.where(F.col("uncommented_posts") > 0)


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author company: Silver posts, distinct authors, comments received, mean body words."""
    return silver(spark, data_dir).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_email").alias("authors"),
        F.sum("comment_count").cast("bigint").alias("total_comments_received"),
        F.avg("body_word_count").alias("avg_body_length"),
    )


def top_posts_per_user(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each author's ``k`` longest surviving posts (by user id).

    The ``row_number() <= k`` filter lets Spark insert a partial per-group limit
    before the shuffle, so a prolific author ships at most ``k`` rows per task.
    """
    rows = ranked(spark, data_dir).where("keep").select("userId", F.col("id").alias("post_id"), "body_word_count", "comment_count")
    order = Window.partitionBy("userId").orderBy(
        F.col("body_word_count").desc(), F.col("post_id").asc(), F.col("comment_count").desc()
    )
    return (
        rows.withColumn("position", F.row_number().over(order).cast("bigint"))
        .where(F.col("position") <= k)
        .select("userId", "position", "post_id", "body_word_count", "comment_count")
    )


def silver_gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver and Gold, then check the written Gold against the written Silver."""
    _, silver_path, gold_path = _published(spark, data_dir, "silver_gold_reconcile")
    return m.reconcile(spark.read.parquet(silver_path), spark.read.parquet(gold_path))


def approx_body_word_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per author name: posts and approximate median and 90th percentile of body words.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so a prolific name never gathers its rows in one place.
    """
    q = F.percentile_approx("body_word_count", [0.5, 0.9], accuracy)
    return silver(spark, data_dir).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("posts"), q.alias("_q")
    ).select(
        "user_name", "posts",
        F.col("_q")[0].cast("bigint").alias("median_words"),
        F.col("_q")[1].cast("bigint").alias("p90_words"),
    )


def approx_top_commented_posts(spark: SparkSession, data_dir: str, share: float = 0.002) -> DataFrame:
    """Posts holding at least ``share`` of all non-null-postId comments, with their counts.

    Counts come from a map-side combined aggregate; the total is a scalar
    subquery, so nothing is collected to the driver and nothing is joined.
    """
    comments = read_table(spark, data_dir, API_COMMENTS).where(F.col("postId").isNotNull()).select("postId")
    counts = comments.groupBy("postId").agg(F.count(F.lit(1)).alias("n"))
    total = comments.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "postId", F.col("n").cast("double").alias("comment_count_estimate")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables registered as views under their names).
# ---------------------------------------------------------------------------

_WS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


def _words_sql(col: str) -> str:
    return f"len(regexp_extract_all({col}, '[^{_WS}]+'))::BIGINT"


SILVER_STEPS_SQL = f"""
WITH u AS (SELECT id AS author_id, name AS user_name, email AS user_email, company.name AS company_name
           FROM api_users),
p AS (SELECT id, userId, title, body, {_words_sql('title')} AS title_word_count,
             {_words_sql('body')} AS body_word_count FROM api_posts),
c AS (SELECT postId, count(*)::BIGINT AS comment_count FROM api_comments WHERE postId IS NOT NULL GROUP BY postId),
j AS (SELECT p.*, u.user_name, u.user_email, u.company_name, coalesce(c.comment_count, 0)::BIGINT AS comment_count
      FROM p JOIN u ON p.userId = u.author_id LEFT JOIN c ON p.id = c.postId),
r AS (SELECT *, dense_rank() OVER (PARTITION BY userId ORDER BY body_word_count DESC NULLS LAST)::BIGINT
                AS user_post_rank FROM j),
silver AS (SELECT id AS post_id, user_name, user_email, company_name, title, title_word_count, body_word_count,
                  comment_count, user_post_rank, userId
           FROM r WHERE title IS NOT NULL AND title <> '' AND body IS NOT NULL AND body <> ''),
gold AS (SELECT user_name, count(*)::BIGINT AS total_posts, sum(comment_count)::BIGINT AS total_comments_received,
                avg(body_word_count) AS avg_body_length FROM silver GROUP BY user_name)
"""

FLATTEN_COMPANY_SQL = "SELECT id, company.name AS company_name FROM api_users"

JOIN_POSTS_USERS_SQL = SILVER_STEPS_SQL + """
SELECT p.id, p.userId, p.title, p.body, u.user_name, u.user_email, u.company_name
FROM p JOIN u ON p.userId = u.author_id"""

COMMENTS_PER_POST_SQL = SILVER_STEPS_SQL + "SELECT postId, comment_count FROM c"

JOIN_COMMENT_COUNTS_SQL = SILVER_STEPS_SQL + """
SELECT p.id, coalesce(c.comment_count, 0)::BIGINT AS comment_count FROM p LEFT JOIN c ON p.id = c.postId"""

WORD_COUNTS_SQL = SILVER_STEPS_SQL + "SELECT id, title_word_count, body_word_count FROM p"

USER_POST_RANK_SQL = SILVER_STEPS_SQL + "SELECT id, userId, body_word_count, user_post_rank FROM r"

NON_EMPTY_POSTS_SQL = SILVER_STEPS_SQL + """
SELECT id, userId, title, body_word_count, user_post_rank FROM r
WHERE title IS NOT NULL AND title <> '' AND body IS NOT NULL AND body <> ''"""

SILVER_ENRICHED_POSTS_SQL = SILVER_STEPS_SQL + """
SELECT post_id, user_name, user_email, company_name, title, title_word_count, body_word_count, comment_count,
       user_post_rank
FROM silver"""

GOLD_USER_SUMMARY_SQL = SILVER_STEPS_SQL + "SELECT * FROM gold"

GATE_NOT_NULL_SQL = SILVER_STEPS_SQL + """
SELECT column_name, null_rows::BIGINT AS null_rows FROM (
  SELECT 'post_id' AS column_name, count_if(post_id IS NULL) AS null_rows, 1 AS o FROM silver UNION ALL
  SELECT 'user_name', count_if(user_name IS NULL), 2 FROM silver UNION ALL
  SELECT 'user_email', count_if(user_email IS NULL), 3 FROM silver UNION ALL
  SELECT 'title', count_if(title IS NULL), 4 FROM silver UNION ALL
  SELECT 'title_word_count', count_if(title_word_count IS NULL), 5 FROM silver UNION ALL
  SELECT 'body_word_count', count_if(body_word_count IS NULL), 6 FROM silver UNION ALL
  SELECT 'comment_count', count_if(comment_count IS NULL), 7 FROM silver UNION ALL
  SELECT 'user_post_rank', count_if(user_post_rank IS NULL), 8 FROM silver)"""

GATE_NON_NEGATIVE_SQL = SILVER_STEPS_SQL + """
SELECT count_if(comment_count IS NULL OR comment_count < 0)::BIGINT AS violating_rows FROM silver"""

PARQUET_SINK_SQL = SILVER_STEPS_SQL + """
SELECT 'silver_enriched_posts' AS table_name, (SELECT count(*) FROM silver)::BIGINT AS rows_written
UNION ALL SELECT 'gold_user_summary', (SELECT count(*) FROM gold)::BIGINT"""

DUPLICATE_USER_IDS_SQL = """
SELECT id, count(*)::BIGINT AS rows, count(DISTINCT u)::BIGINT AS versions, count(DISTINCT name)::BIGINT AS names
FROM (SELECT id, name, api_users AS u FROM api_users) GROUP BY id HAVING count(*) >= 2"""

ORPHAN_POSTS_SQL = """
SELECT id, userId, CASE WHEN userId IS NULL THEN 'null author' ELSE 'unknown author' END AS reason
FROM api_posts p WHERE userId IS NULL OR NOT EXISTS (SELECT 1 FROM api_users u WHERE u.id = p.userId)"""

ORPHAN_COMMENTS_SQL = """
SELECT postId, count(*)::BIGINT AS comments FROM api_comments c
WHERE postId IS NULL OR NOT EXISTS (SELECT 1 FROM api_posts p WHERE p.id = c.postId) GROUP BY postId"""

PARQUET_SCAN_SQL = """
SELECT 'api_users' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_ids FROM api_users
UNION ALL SELECT 'api_posts', count(*)::BIGINT, count(DISTINCT id)::BIGINT FROM api_posts
UNION ALL SELECT 'api_comments', count(*)::BIGINT, count(DISTINCT id)::BIGINT FROM api_comments"""

INGEST_VOLUME_BY_DAY_SQL = """
SELECT entity, CAST(CAST(ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS ingest_day,
       count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_ids
FROM (SELECT 'users' AS entity, id, ingested_at FROM api_users UNION ALL
      SELECT 'posts', id, ingested_at FROM api_posts UNION ALL
      SELECT 'comments', id, ingested_at FROM api_comments)
GROUP BY 1, 2"""

COMMENT_COUNT_DISTRIBUTION_SQL = SILVER_STEPS_SQL + """
SELECT comment_count, count(*)::BIGINT AS posts FROM silver GROUP BY comment_count"""

POSTS_WITHOUT_COMMENTS_SQL = SILVER_STEPS_SQL + """
SELECT user_name, count_if(comment_count = 0)::BIGINT AS uncommented_posts, count(*)::BIGINT AS total_posts
FROM silver GROUP BY user_name HAVING count_if(comment_count = 0) > 0"""

COMPANY_SUMMARY_SQL = SILVER_STEPS_SQL + """
SELECT company_name, count(*)::BIGINT AS posts, count(DISTINCT user_email)::BIGINT AS authors,
       sum(comment_count)::BIGINT AS total_comments_received, avg(body_word_count) AS avg_body_length
FROM silver GROUP BY company_name"""

TOP_POSTS_PER_USER_SQL = SILVER_STEPS_SQL + """
SELECT userId, position, post_id, body_word_count, comment_count FROM (
  SELECT userId, post_id, body_word_count, comment_count,
         row_number() OVER (PARTITION BY userId ORDER BY body_word_count DESC, post_id ASC, comment_count DESC)::BIGINT
           AS position
  FROM silver) WHERE position <= 3"""

SILVER_GOLD_RECONCILE_SQL = SILVER_STEPS_SQL + """
SELECT s.silver_rows, s.silver_comments, g.gold_rows, g.gold_posts, g.gold_comments, s.distinct_names,
       g.gold_posts = s.silver_rows AND g.gold_comments = s.silver_comments AND g.gold_rows = s.distinct_names
         AS consistent
FROM (SELECT count(*)::BIGINT AS silver_rows, coalesce(sum(comment_count), 0)::BIGINT AS silver_comments,
             count(DISTINCT user_name)::BIGINT AS distinct_names FROM silver) s,
     (SELECT count(*)::BIGINT AS gold_rows, coalesce(sum(total_posts), 0)::BIGINT AS gold_posts,
             coalesce(sum(total_comments_received), 0)::BIGINT AS gold_comments FROM gold) g"""
