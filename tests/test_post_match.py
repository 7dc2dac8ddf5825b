"""Comments matched with posts, and late comments recovered, on made-up feeds."""

import datetime as dt
from blogmart.sources.tables import BLOG_COMMENTS, BLOG_POSTS
from blogmart.streaming import post_match


def _day(n):
    return dt.datetime(2023, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def test_comments_wait_for_their_posts_across_restarts(spark, scratch):
    def comment(comment_id, post_id, day):
        return {"comment_id": comment_id, "post_id": post_id, "ingested_at": _day(day)}

    def post(post_id, title, day):
        return {"post_id": post_id, "title": title, "ingested_at": _day(day)}

    # Comment 2 is 10 days early, comment 3 exactly 30, comment 4 a day more; 5 has no post.
    # Comment 4 comes again later, when its post is in reach; its first arrival counts.
    deliveries = [
        ([comment(1, 10, 1), comment(2, 11, 5), comment(4, 12, 4), comment(5, None, 5)], [post(10, "first", 0)]),
        ([comment(3, 12, 5), comment(4, 12, 9)], [post(10, "first, changed", 9), post(11, "second", 15)]),
        ([comment(6, 10, 35)], [post(12, "third", 35)]),
        ([comment(None, None, 90)], [post(13, "later", 90)]),  # lets the watermark pass all that waits
    ]
    for comments, posts in deliveries:
        _rows(spark, BLOG_COMMENTS, comments).write.mode("append").parquet(f"{scratch}/comments")
        _rows(spark, BLOG_POSTS, posts).write.mode("append").parquet(f"{scratch}/posts")
        post_match.run_comment_post_match(
            spark, f"{scratch}/comments", f"{scratch}/posts", f"{scratch}/out", f"{scratch}/checkpoint", parts=2)
    matched = post_match.read_matched_comments(spark, f"{scratch}/out")
    assert {(r.comment_id, r.title, r.comment_first) for r in matched.collect()} == {
        (1, "first", False), (2, "second", True), (3, "third", True), (6, "first", False)}
    unmatched = post_match.read_unmatched_comments(spark, f"{scratch}/out")
    assert {r.comment_id for r in unmatched.collect()} == {4, 5}
