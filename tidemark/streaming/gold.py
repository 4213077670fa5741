"""Keeping Silver and Gold current as Bronze rows stream in, without rebuilding everything.

Bronze users, posts and comments arrive as three streams in any interleaving.
Each micro-batch:

1. adds its users, its posts (without body text, with word counts) and its
   comment counts per post to slim Bronze copies;
2. finds the authors it can change: new users, authors of new posts, and
   authors of posts that received comments;
3. recomputes Silver (join, counts, rank, filter) for those authors only, runs
   both gates on it, and adds the result as their newest rows, together with
   what each of them contributes to Gold;
4. recomputes Gold for the names of those authors.

An author's newest Silver rows replace all earlier ones, and a name's newest
Gold row likewise. Bronze rows are only ever added, so none of them has to
vanish. A micro-batch replayed after a restart replaces its own rows, so
nothing is counted twice. Every few micro-batches the tables are merged, which
drops replaced rows and small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import medallion as m
from tidemark.session import checkpointed
from tidemark.sources.change_tables import EPOCH, ChangeTable, ChangeTables, newest
from tidemark.streaming.common import latest_per_key, start

CHANGE_SCHEMA = (
    "entity string, id bigint, userId bigint, postId bigint, title string, body string, "
    "name string, email string, company_name string"
)
SILVER_SCHEMA = (
    "userId bigint, post_id bigint, user_name string, user_email string, company_name string, title string, "
    "title_word_count bigint, body_word_count bigint, comment_count bigint, user_post_rank bigint"
)


def _counts(partials: DataFrame) -> DataFrame:
    """Comments per post from those of each micro-batch."""
    return partials.groupBy("postId").agg(F.sum("comment_count").cast("bigint").alias("comment_count"), F.max(EPOCH).alias(EPOCH))


TABLES = [
    ChangeTable("users", "id bigint, name string, email string, company_name string", "id"),
    ChangeTable(
        "posts", "id bigint, userId bigint, title string, title_word_count bigint, body_word_count bigint, keep boolean", "userId"
    ),
    ChangeTable("post_authors", "id bigint, userId bigint", "id", source="posts"),
    ChangeTable("comment_counts", "postId bigint, comment_count bigint", "postId", merge=_counts),
    ChangeTable("silver", SILVER_SCHEMA, "userId", merge=lambda rows: newest(rows, "userId")),
    ChangeTable(
        "contributions", "userId bigint, user_name string, posts bigint, comments bigint, words bigint", "user_name",
        merge=lambda rows: newest(rows, "userId", "user_name"),
    ),
    ChangeTable(
        "gold", "user_name string, total_posts bigint, total_comments_received bigint, avg_body_length double", "user_name",
        merge=lambda rows: newest(rows, "user_name"),
    ),
]


def changes(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """The three Bronze streams as one stream of tagged rows with a common schema."""
    cols = [c.split()[0] for c in CHANGE_SCHEMA.split(", ")]

    def tagged(df: DataFrame, entity: str) -> DataFrame:
        df = df.withColumn("entity", F.lit(entity))
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                           for c, t in (x.split() for x in CHANGE_SCHEMA.split(", "))])

    users = m.flatten_company(users)
    return tagged(users, "users").unionByName(tagged(posts, "posts")).unionByName(tagged(comments, "comments")).select(*cols)


class IncrementalGold:
    """Silver and Gold kept current under ``root`` from a stream of Bronze changes."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 20):
        self.tables = ChangeTables(spark, root, TABLES, merge_every)

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        self.tables.merge_before(epoch_id)
        batch.persist()
        try:
            self._append_bronze(batch, epoch_id)
            authors = self._touched_authors(batch)
        finally:
            batch.unpersist()
        names = self._refresh_silver(authors, epoch_id)
        self._refresh_gold(names, epoch_id)

    def _append_bronze(self, batch: DataFrame, epoch_id: int) -> None:
        self.tables.append("users", batch.where("entity = 'users'"), epoch_id)
        self.tables.append("posts", m.slim_posts(batch.where("entity = 'posts' and userId is not null")), epoch_id)
        self.tables.append("comment_counts", m.counts_per_post(batch.where("entity = 'comments'")), epoch_id)

    def _touched_authors(self, batch: DataFrame) -> DataFrame:
        """The ids of all authors whose Silver rows the micro-batch can change."""
        commented = batch.where("entity = 'comments' and postId is not null").select(F.col("postId").alias("id")).distinct()
        found = batch.where("entity = 'users'").select(F.col("id").alias("userId"))
        found = found.unionByName(batch.where("entity = 'posts'").select("userId"))
        found = found.unionByName(self.tables.rows("post_authors", commented).select("userId"))
        return checkpointed(found.where("userId is not null").distinct())

    def _refresh_silver(self, authors: DataFrame, epoch_id: int) -> DataFrame:
        """Recompute Silver and the contributions to Gold of ``authors``; return their names."""
        users = self.tables.rows("users", authors.withColumnRenamed("userId", "id"))
        posts = checkpointed(self.tables.rows("posts", authors).drop(EPOCH))
        counts = _counts(self.tables.rows("comment_counts", posts.select(F.col("id").alias("postId")).distinct())).drop(EPOCH)
        ranked = m.join_and_rank(posts, m.authors(users), counts)
        silver = checkpointed(m.silver_projection(ranked, extra_keys=["userId"]))
        m.check_gates(silver)
        self.tables.append("silver", silver, epoch_id)
        contributions = checkpointed(silver.groupBy("userId", "user_name").agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("comment_count").cast("bigint").alias("comments"),
            F.sum("body_word_count").cast("bigint").alias("words"),
        ))
        self.tables.append("contributions", contributions, epoch_id)
        return contributions.select("user_name").distinct()

    def _refresh_gold(self, names: DataFrame, epoch_id: int) -> None:
        parts = latest_per_key(self.tables.rows("contributions", names), ["userId", "user_name"])
        gold = parts.groupBy("user_name").agg(
            F.sum("posts").cast("bigint").alias("total_posts"),
            F.sum("comments").cast("bigint").alias("total_comments_received"),
            (F.sum("words") / F.sum("posts")).alias("avg_body_length"),
        )
        self.tables.append("gold", gold, epoch_id)

    def silver(self) -> DataFrame:
        return newest(self.tables.rows("silver"), "userId").drop("userId", EPOCH)

    def gold(self) -> DataFrame:
        return latest_per_key(self.tables.rows("gold"), ["user_name"])


def start_refresh(users: DataFrame, posts: DataFrame, comments: DataFrame, root: str, checkpoint: str,
                  merge_every: int = 20, **trigger) -> tuple[IncrementalGold, StreamingQuery]:
    """Start keeping Silver and Gold under ``root`` current from three Bronze streams."""
    state = IncrementalGold(users.sparkSession, root, merge_every)
    query = start(changes(users, posts, comments), state.apply, checkpoint, **trigger)
    return state, query
