"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas, never inferred, so an empty or
cleared table still has its columns and types, and a stray extra column in
storage never leaks into a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENGAGEMENT = T.StructType(
    [
        T.StructField("score", T.LongType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("num_comments", T.LongType()),
    ]
)

POST_COLUMNS = [
    "post_id",
    "source",
    "subreddit",
    "title",
    "content",
    "url",
    "author",
    "timestamp",
    "engagement",
    "category",
    "collected_at",
]

POSTS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("engagement", ENGAGEMENT),
        T.StructField("category", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)

TREND_COLUMNS = [
    "title",
    "mentions",
    "total_score",
    "avg_score",
    "total_comments",
    "avg_upvote_ratio",
    "sources",
    "subreddits",
    "first_seen",
    "last_seen",
    "trend_score",
    "time_diff_hours",
    "velocity",
    "status",
]

TREND_STORE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("total_score", T.LongType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("total_comments", T.LongType()),
        T.StructField("avg_upvote_ratio", T.DoubleType()),
        T.StructField("sources", T.ArrayType(T.StringType())),
        T.StructField("subreddits", T.ArrayType(T.StringType())),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("trend_score", T.DoubleType()),
        T.StructField("time_diff_hours", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
TREND_STORE_COLUMNS = [f.name for f in TREND_STORE.fields]

KEYWORD_LOG = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("total_engagement", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
KEYWORD_LOG_COLUMNS = [f.name for f in KEYWORD_LOG.fields]

ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

POST_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TOPICS = T.StructType(
    [
        T.StructField("topic_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_min", T.LongType()),
        T.StructField("base_max", T.LongType()),
    ]
)

GLOSSARY = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("translation", T.StringType()),
    ]
)

ANALYSIS_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("window_hours", T.IntegerType()),
        T.StructField("min_mentions", T.IntegerType()),
    ]
)

# Table name -> declared schema, for reading a folder of tables by name.
TABLES = {
    "posts": POSTS,
    "post_docs": POST_DOCS,
    "topics": TOPICS,
    "trend_store": TREND_STORE,
    "keyword_log": KEYWORD_LOG,
    "alerts": ALERTS,
    "glossary": GLOSSARY,
    "analysis_runs": ANALYSIS_RUNS,
}
