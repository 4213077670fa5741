"""Bronze -> Silver -> Gold operators of the API ingestion job.

Silver: posts inner-joined to their authors (a user id on k user rows gives k
rows), left-joined to per-post comment counts (0 when none), word counts of
title and body, a dense rank of each author's posts by body words (longest
first, null bodies last), then posts with an empty or null title or body are
dropped; ranks are computed before that filter, so they can have gaps.
Gold: Silver summarised per author *name*.

Plan notes for large inputs:

* Comment counts are aggregated before the join (map-side combine), so the
  join carries one row per post id rather than one per comment.
* ``body`` is reduced to its word count and a keep flag before the joins and
  the rank, so long texts never travel through a shuffle.
* The rank is computed on the distinct ``(userId, body_word_count)`` pairs and
  joined back, so a prolific author does not put all their posts in one
  window task; dense rank over the distinct values equals dense rank over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import word_count
from tidemark.session import checkpointed

SILVER_COLUMNS = [
    "post_id",
    "user_name",
    "user_email",
    "company_name",
    "title",
    "title_word_count",
    "body_word_count",
    "comment_count",
    "user_post_rank",
]
# Silver columns that must not be null before publishing (company_name may be).
REQUIRED_COLUMNS = [c for c in SILVER_COLUMNS if c != "company_name"]
GATE_FAILED = "Data quality check failed:"
NEGATIVE_COUNT_MESSAGE = f"{GATE_FAILED} comment_count must be >= 0"


class DataQualityError(ValueError):
    """A Silver gate failed; nothing was published."""


def flatten_company(users: DataFrame) -> DataFrame:
    """Add ``company_name`` = ``company.name``; null when company is null or not an object."""
    fields = {f.name: f.dataType for f in users.schema.fields}
    company = fields.get("company")
    if isinstance(company, T.StructType) and "name" in company.fieldNames():
        name = F.col("company.name")
    elif company is None and "company_name" in fields:
        name = F.col("company_name")
    else:
        name = F.lit(None)
    return users.withColumn("company_name", name.cast("string"))


def join_posts_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Inner equi-join ``posts.userId = users.id``; orphan and null-author posts drop out.

    One plain join, so that adaptive execution can split a prolific author's posts over many tasks.
    """
    return posts.join(authors(users), F.col("userId") == F.col("author_id")).drop("author_id")


def comments_per_post(comments: DataFrame) -> DataFrame:
    """``(postId, comment_count)`` for every non-null postId, repeated rows counted."""
    return counts_per_post(comments)


def join_comment_counts(posts: DataFrame, counts: DataFrame, id_col: str = "id") -> DataFrame:
    """Left join posts to per-post counts; a post nobody commented on gets 0."""
    joined = posts.join(counts, posts[id_col] == counts["postId"], "left").drop(counts["postId"])
    return joined.withColumn("comment_count", F.coalesce(F.col("comment_count"), F.lit(0).cast("bigint")))


def with_word_counts(posts: DataFrame) -> DataFrame:
    """Add title and body word counts."""
    return posts.withColumn("title_word_count", word_count("title")).withColumn(
        "body_word_count", word_count("body")
    )


def length_ranks(posts: DataFrame, group=("userId",), value: str = "body_word_count",
                 out: str = "user_post_rank") -> DataFrame:
    """Dense rank of each distinct ``value`` within ``group``: largest first, nulls last.

    Ranking the distinct (group, value) pairs gives the same dense rank as
    ranking rows; the distinct is map-side combined, so a prolific author
    contributes at most one row per distinct length to the window.
    """
    group = list(group)
    pairs = posts.select(*group, value).distinct()
    order = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    return pairs.withColumn(out, F.dense_rank().over(order).cast("bigint"))


def attach_ranks(df: DataFrame, ranks: DataFrame, group=("userId",), value: str = "body_word_count") -> DataFrame:
    """Join ranks back on the group and (null-safely) the value.

    The join key includes the length, so one author's rows spread over many tasks.
    """
    group = list(group)
    renamed = ranks.select(
        *[F.col(c).alias(f"_rank_{c}") for c in group], F.col(value).alias("_rank_value"),
        *[c for c in ranks.columns if c not in group and c != value],
    )
    cond = df[value].eqNullSafe(renamed["_rank_value"])
    for c in group:
        cond = cond & (df[c] == renamed[f"_rank_{c}"])
    return df.join(renamed, cond, "inner").drop("_rank_value", *[f"_rank_{c}" for c in group])


def dense_rank_by_length(df: DataFrame, group=("userId",), value: str = "body_word_count",
                         out: str = "user_post_rank") -> DataFrame:
    """Add the dense rank of ``value`` within ``group`` (largest first, nulls last) to ``df``."""
    return attach_ranks(df, length_ranks(df, group, value, out), group, value)


def is_non_empty(c: str) -> F.Column:
    """True when the column is present and not the empty string (no stripping)."""
    return F.col(c).isNotNull() & (F.col(c) != "")


def slim_posts(posts: DataFrame, extra_keys=()) -> DataFrame:
    """Posts reduced to ids, title, word counts and a ``keep`` flag (title and body non-empty).

    The body text is dropped here, before any shuffle.
    """
    return with_word_counts(posts.select(*extra_keys, "id", "userId", "title", "body")).withColumn(
        "keep", is_non_empty("title") & is_non_empty("body")
    ).drop("body")


def authors(users: DataFrame, extra_keys=()) -> DataFrame:
    """Users as join key plus the author columns Silver keeps."""
    return flatten_company(users).select(
        *extra_keys,
        F.col("id").alias("author_id"),
        F.col("name").alias("user_name"),
        F.col("email").alias("user_email"),
        "company_name",
    )


def counts_per_post(comments: DataFrame, extra_keys=()) -> DataFrame:
    """Comments counted per non-null post id (and extra keys), repeats counted."""
    return (
        comments.where(F.col("postId").isNotNull())
        .groupBy(*extra_keys, "postId")
        .agg(F.count(F.lit(1)).alias("comment_count"))
    )


def join_and_rank(posts: DataFrame, author_rows: DataFrame, counts: DataFrame, extra_keys=()) -> DataFrame:
    """Join slim posts to authors (inner) and counts (left, 0 when none), then rank per author.

    Ranks come from the posts themselves: a post whose author is missing is
    dropped by the join anyway, so the ranking needs no join with users.
    """
    keys = list(extra_keys)
    author_rows = author_rows.select(*[F.col(k).alias(f"_author_{k}") for k in keys],
                                     *[c for c in author_rows.columns if c not in keys])
    same = posts["userId"] == author_rows["author_id"]
    for k in keys:
        same = same & (posts[k] == author_rows[f"_author_{k}"])
    joined = posts.join(author_rows, same)
    joined = joined.drop("author_id", *[f"_author_{k}" for k in keys])
    cond = joined["id"] == counts["postId"]
    for k in keys:
        cond = cond & (joined[k] == counts[k])
    joined = joined.join(counts, cond, "left").drop("postId", *[counts[k] for k in keys])
    joined = joined.withColumn("comment_count", F.coalesce(F.col("comment_count"), F.lit(0).cast("bigint")))
    group = (*keys, "userId")
    return attach_ranks(joined, length_ranks(posts.where(F.col("userId").isNotNull()), group), group)


def ranked_posts(users: DataFrame, posts: DataFrame, comments: DataFrame, extra_keys=()) -> DataFrame:
    """Joined, counted and ranked posts before the empty-text filter.

    Carries ``userId`` and a ``keep`` flag (title and body present and non-empty)
    instead of the body text. ``extra_keys`` (e.g. a fetch round id) are added to
    every join and partition key, so independent rounds never mix. The posts without
    their texts are checkpointed, so that the join and the rank share one scan.
    """
    return join_and_rank(
        checkpointed(slim_posts(posts, extra_keys)), authors(users, extra_keys), counts_per_post(comments, extra_keys), extra_keys
    )


def silver_projection(ranked: DataFrame, extra_keys=()) -> DataFrame:
    """Keep non-empty posts and give Silver its nine columns (body and author id dropped)."""
    return ranked.where(F.col("keep")).select(
        *extra_keys,
        F.col("id").alias("post_id"),
        *SILVER_COLUMNS[1:],
    )


def build_silver(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Silver enriched posts, before the publishing gates."""
    return silver_projection(ranked_posts(users, posts, comments))


def gate_counts(silver: DataFrame, extra_keys=()) -> DataFrame:
    """One aggregate computing both gates: nulls per required column and negative counts."""
    return silver.groupBy(*extra_keys).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS],
        F.count_if(~F.coalesce(F.col("comment_count") >= 0, F.lit(False))).alias("negative_comment_count"),
    )


def null_gate_rows(counts: DataFrame) -> DataFrame:
    """``(column_name, null_rows)`` rows from a one-row gate aggregate."""
    stack = ", ".join(f"'{c}', `{c}`" for c in REQUIRED_COLUMNS)
    return counts.selectExpr(f"stack({len(REQUIRED_COLUMNS)}, {stack}) AS (column_name, null_rows)")


def raise_on_gate_failure(counts_row, sample_post_ids=()) -> None:
    """Raise :class:`DataQualityError` from a collected gate row; null check first."""
    nulls = {c: counts_row[c] for c in REQUIRED_COLUMNS if counts_row[c]}
    if nulls:
        detail = ", ".join(f"{c} ({n} rows)" for c, n in nulls.items())
        sample = f"; e.g. post_id {', '.join(str(p) for p in sample_post_ids)}" if sample_post_ids else ""
        raise DataQualityError(f"{GATE_FAILED} null values found in required fields: {detail}{sample}")
    if counts_row["negative_comment_count"]:
        raise DataQualityError(NEGATIVE_COUNT_MESSAGE)


def check_gates(silver: DataFrame, sample_size: int = 10) -> None:
    """Run both gates as one job; raise before anything is written.

    A failing null gate names up to ``sample_size`` offending post ids.
    """
    counts = gate_counts(silver).first()
    sample = []
    if any(counts[c] for c in REQUIRED_COLUMNS):
        any_null = None
        for c in REQUIRED_COLUMNS:
            any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
        sample = [r[0] for r in silver.where(any_null).select("post_id").limit(sample_size).collect()]
    raise_on_gate_failure(counts, sample)


def gold_summary(silver: DataFrame, extra_keys=()) -> DataFrame:
    """Per author name: posts, comments received and mean body length in words."""
    return silver.groupBy(*extra_keys, "user_name").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.sum("comment_count").cast("bigint").alias("total_comments_received"),
        F.avg("body_word_count").alias("avg_body_length"),
    )


RECONCILE_COLUMNS = ["silver_rows", "silver_comments", "gold_rows", "gold_posts", "gold_comments", "distinct_names"]


def reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row checking that Gold adds up to Silver (posts, comments and names).

    Both sides are aggregated to one row each and merged by a union and a
    single aggregate, so the check is two scans and no join.
    """
    silver_totals = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.coalesce(F.sum("comment_count"), F.lit(0)).cast("bigint").alias("silver_comments"),
        F.count_distinct("user_name").alias("distinct_names"),
    )
    gold_totals = gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.coalesce(F.sum("total_posts"), F.lit(0)).cast("bigint").alias("gold_posts"),
        F.coalesce(F.sum("total_comments_received"), F.lit(0)).cast("bigint").alias("gold_comments"),
    )
    merged = silver_totals.unionByName(gold_totals, allowMissingColumns=True).agg(
        *[F.max(c).cast("bigint").alias(c) for c in RECONCILE_COLUMNS]
    )
    return merged.withColumn(
        "consistent",
        (F.col("gold_posts") == F.col("silver_rows"))
        & (F.col("gold_comments") == F.col("silver_comments"))
        & (F.col("gold_rows") == F.col("distinct_names")),
    )
