"""Sources, sinks, checks, loads and the refresh on small made-up exports."""

import os

import pytest
from pyspark.sql import functions as F

from blogmart.operators import checks
from blogmart.plans import refresh, sinks, star
from blogmart.sources import files, tables, warehouse

# Made-up author records and comments covering the matching rules.
AUTHORS = [(7, "Ash", "9", "4", "300", "100"), (8, "Blair", "10", "2", "310", "120"),
           (9, "Cam", "n/a", "1", "320", "130"), (9, "Drew", "10", "3", "330", "140")]
COMMENTS = [(1, 10, "Good post", "7"), (2, 10, "fine", "07"), (3, 10, "fine", "guest"),
            (4, 10, "fine", None), (5, 10, "Good", "Ash"), (6, 10, None, "7"),
            (7, 10, " ", "7"), (8, 11, "bad", "9"), (9, 12, "good", "7"), (9, 12, "good", "7"),
            (10, 99, "é" * 7501, "7")]


def write_exports(spark, folder):
    ts = "2023-01-01 00:00:00"
    a = spark.createDataFrame([r + (ts,) for r in AUTHORS],
                              "author_id long, author string, meibi string, meibx string, "
                              "word_count_stopwords string, word_count_nostopwords string, "
                              "ingested_at string").withColumn("ingested_at", F.to_timestamp("ingested_at"))
    c = spark.createDataFrame([r + ("2023-01-01 10:00:00", "1", ts) for r in COMMENTS],
                              "comment_id long, post_id long, content string, author string, "
                              "date string, vote string, ingested_at string").withColumn(
        "ingested_at", F.to_timestamp("ingested_at"))
    p = spark.createDataFrame([(10, "T10", "Ash", 7, "3", "body", "https://x.example/a", "2023-01-01 00:00:00", "2", ts)],
                              "post_id long, title string, blogger_name string, blogger_id long, "
                              "number_of_comments string, content string, url string, date string, "
                              "number_of_retrieved_comments string, ingested_at string").withColumn(
        "ingested_at", F.to_timestamp("ingested_at"))
    lex = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    mods = spark.createDataFrame([("not", "negator")], "token string, role string")
    for name, df in [("blog_authors", a), ("blog_comments", c), ("blog_posts", p),
                     ("sentiment_lexicon", lex), ("sentiment_modifiers", mods)]:
        df.write.parquet(tables.table_path(folder, name))
    return star.Exports.in_folder(folder)


@pytest.fixture
def exports(spark, scratch):
    return write_exports(spark, os.path.join(scratch, "exports"))


def test_comment_review_matching_rules(spark, exports):
    rows = star.build_star_table(spark, exports, "comment_review").collect()
    got = sorted((r["comment_id"], r["author"], r["content"][:9], r["sentiment"]) for r in rows)
    assert ("1", "Ash", "good post", "POSITIVE") in got
    assert ("7", "Ash", " ", "NEUTRAL") in got
    assert sorted(a for c, a, _, _ in got if c == "8") == ["Cam", "Drew"]
    assert [c for c, *_ in got].count("9") == 2
    assert not {"2", "3", "4", "5", "6"} & {c for c, *_ in got}


def test_reviews_before_labelling(spark, exports, scratch):
    rows = [tuple(row) for row in star.review_staging(spark, os.path.join(scratch, "exports")).collect()]
    day = "2023-01-01 10:00:00"
    assert sorted(row for row in rows if len(row[-1]) < 20) == [
        ("Ash", "7", "10", "1", day, "good post"), ("Ash", "7", "10", "7", day, " "),
        ("Ash", "7", "12", "9", day, "good"), ("Ash", "7", "12", "9", day, "good"),
        ("Cam", "9", "11", "8", day, "bad"), ("Drew", "9", "11", "8", day, "bad")]
    assert len(rows) == 7


def test_audit_counts_the_files_of_each_export(spark, exports, scratch):
    for name, files_wanted in (("blog_comments", 3), ("blog_posts", 2)):
        path = os.path.join(scratch, "split", f"{name}.parquet")
        parts = spark.read.parquet(tables.table_path(os.path.join(scratch, "exports"), name)).collect()
        schema = spark.read.parquet(tables.table_path(os.path.join(scratch, "exports"), name)).schema
        for _ in range(files_wanted):
            spark.createDataFrame(parts, schema).coalesce(1).write.mode("append").parquet(path)
    split = star.Exports(exports.authors, *[os.path.join(scratch, "split", f"{n}.parquet") for n in ("blog_posts", "blog_comments")],
                         exports.lexicon, exports.modifiers)
    warehouse.create_database(spark, "blogmart_test_audit", os.path.join(scratch, "audit"))
    warehouse.create_warehouse_tables(spark, "blogmart_test_audit")
    refresh.stage_all(spark, split, os.path.join(scratch, "staging"), "blogmart_test_audit")
    authors = len(spark.read.parquet(exports.authors).inputFiles())
    rows = spark.table("blogmart_test_audit.script_log").collect()
    assert sorted(map(tuple, rows)) == [("authors", authors), ("comments", 3), ("posts", 2)]


def test_checks_report_planted_violations(spark, exports, scratch):
    root = os.path.join(scratch, "staging")
    refresh.stage_all(spark, exports, root)
    staged = refresh.staged_tables(spark, root)
    keys = {(r[0], r[1]): r[2] for r in checks.key_violations(staged).collect()}
    assert keys[("author", "9")] == 2 and keys[("comments", "9")] == 2
    widths = {(r[0], r[1]) for r in checks.column_violations(staged).collect()}
    assert ("comment_review", "content") in widths and ("comments", "content") not in widths


def test_refresh_overwrite_append_and_strict(spark, exports, scratch):
    staging = os.path.join(scratch, "staging")
    os.makedirs(os.path.join(staging, "keep_me"))
    db, loc = "blogmart_test_refresh", os.path.join(scratch, "wh")
    first = dict(refresh.refresh_warehouse(spark, exports, staging, db,
                                           database_location=loc).counts.collect())
    second = dict(refresh.refresh_warehouse(spark, exports, staging, db,
                                            database_location=loc).counts.collect())
    assert first == second and first["comments"] == len(COMMENTS)
    assert os.path.isdir(os.path.join(staging, "keep_me"))
    appended = dict(refresh.refresh_warehouse(spark, exports, staging, db, mode="append",
                                              database_location=loc).counts.collect())
    assert appended == {k: 2 * v for k, v in first.items()}
    with pytest.raises(refresh.ViolationsFound):
        refresh.refresh_warehouse(spark, exports, staging, db, strict=True, database_location=loc)
    after = dict(refresh.table_counts(spark, db).collect())
    assert after == appended
    log = spark.table(f"{db}.script_log").collect()
    assert {r["script_name"] for r in log} == {"authors", "posts", "comments"}


def test_a_load_takes_the_tables_that_were_checked(spark, exports, scratch):
    root, db = os.path.join(scratch, "staging"), "blogmart_test_checked"
    refresh.stage_all(spark, exports, root)
    checked = refresh.staged_tables(spark, root)
    # Another run stages the author table anew, without any author.
    star.staging_table(spark, root, "author").write(checked["author"].limit(0))
    warehouse.create_database(spark, db, os.path.join(scratch, "wh"))
    warehouse.create_warehouse_tables(spark, db)
    for _ in range(2):
        refresh.load_all(spark, checked, db, "append")
    loaded = dict(refresh.table_counts(spark, db).collect())
    assert loaded == {name: 2 * table.count() for name, table in checked.items()}
    assert loaded["author"] == 2 * len(AUTHORS) and loaded["comments"] == 2 * len(COMMENTS)


def test_bulk_load_binds_by_name(spark, scratch):
    staged = os.path.join(scratch, "wc")
    spark.createDataFrame([("Ash", "7", "1", "2")],
                          "author string, author_id string, word_count_stopwords string, "
                          "word_count_nostopwords string").write.parquet(staged)
    warehouse.create_database(spark, "blogmart_test_bulk", os.path.join(scratch, "wh"))
    warehouse.create_warehouse_tables(spark, "blogmart_test_bulk", reset=True)
    warehouse.bulk_load(spark, staged, "blogmart_test_bulk.word_count")
    row = spark.table("blogmart_test_bulk.word_count").collect()[0]
    assert (row["author_id"], row["author"]) == ("7", "Ash")


def test_write_once_sink_refuses_existing_folder(spark, scratch):
    path = os.path.join(scratch, "once")
    df = spark.createDataFrame([(1,)], "x int")
    sinks.write_once(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(sinks.TargetExists):
        sinks.write_once(df, path)
    assert sorted(os.listdir(path)) == before


# Made-up CSV lines covering the reader's default quoting rules.
CSV_LINES = ['2,,x', '3,"",x', '4,"a, b",x', '5,"say \\"hi\\", ok",x', '7,short',
             '8,long,x,extra', '', '9, pad ,x', '11,NULL,x']


def test_csv_default_options(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as f:
        f.write("\n".join(CSV_LINES) + "\n")
    rows = [tuple(r) for r in files.read_headerless_csv(spark, path, 3).collect()]
    assert rows == [("2", None, "x"), ("3", None, "x"), ("4", "a, b", "x"),
                    ("5", 'say "hi", ok', "x"), ("7", "short", None), ("8", "long", "x"),
                    ("9", " pad ", "x"), ("11", "NULL", "x")]


def test_csv_rfc4180(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as f:
        f.write('6,"say ""hi"", ok",x\n10,"two\nlines",x\n')
    rows = [tuple(r) for r in files.read_headerless_csv(spark, path, 3, rfc4180=True).collect()]
    assert rows == [("6", 'say "hi", ok', "x"), ("10", "two\nlines", "x")]


def test_failed_transform_leaves_loaded_tables(spark, exports, scratch):
    staging = os.path.join(scratch, "staging")
    db, loc = "blogmart_test_failure", os.path.join(scratch, "wh")
    before = dict(refresh.refresh_warehouse(spark, exports, staging, db,
                                            database_location=loc).counts.collect())
    broken = star.Exports(exports.authors, exports.posts, os.path.join(scratch, "missing"),
                          exports.lexicon, exports.modifiers)
    with pytest.raises(Exception):
        refresh.refresh_warehouse(spark, broken, staging, db, database_location=loc)
    assert dict(refresh.table_counts(spark, db).collect()) == before


def test_star_tables_from_csv_exports(spark, exports, scratch):
    csv_root = os.path.join(scratch, "csv")
    for table in ("blog_authors", "blog_posts", "blog_comments"):
        cols = files.CSV_FIELDS[table]
        exports.read(spark, table).select(*[F.col(c).cast("string") for c in cols]).write \
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
            .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(csv_root, f"{table}.csv"))
    csv_exports = star.Exports.in_folder(csv_root, fmt="csv_rfc4180")
    csv_exports.lexicon, csv_exports.modifiers = exports.lexicon, exports.modifiers
    for name in star.STAR_TABLES:
        from_csv = sorted(tuple(r) for r in star.build_star_table(spark, csv_exports, name).collect())
        from_parquet = sorted(tuple(r) for r in star.build_star_table(spark, exports, name).collect())
        assert from_csv == from_parquet, name


def test_refresh_with_the_callers_own_analyser(spark, exports, scratch):
    staging = os.path.join(scratch, "staging")
    db, loc = "blogmart_test_analyser", os.path.join(scratch, "wh")
    result = refresh.refresh_warehouse(
        spark, exports, staging, db, database_location=loc,
        scorer=lambda: lambda text: -1.0 if "good" in text else 0.0)
    labels = {r["content"]: r["sentiment"] for r in spark.table(f"{db}.comment_review").collect()}
    assert labels["good post"] == "NEGATIVE" and labels["bad"] == "NEUTRAL"
    assert {r["table_name"] for r in result.key_violations.collect()} >= {"author", "comments"}
    profile = {r["table_name"]: r for r in refresh.table_profile(spark, db).collect()}
    assert profile["comments"]["n_rows"] == len(COMMENTS)
    assert profile["comments"]["n_distinct_rows"] == len(COMMENTS) - 1
    assert profile["comments"]["n_null_cells"] == 2


def test_validation_splits_clean_rows_from_failing_ones(spark, scratch):
    from blogmart.operators import validation
    path = os.path.join(scratch, "validated")
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (3, "b"), (-4, None)], "id long, text string")
    rules = {"no_text": F.col("text").isNull(), "negative": F.col("id") < 0}
    validation.write_validated(validation.with_broken_rules(rows, rules), path)
    clean = validation.read_clean(spark, path)
    assert clean.columns == rows.columns and sorted(map(tuple, clean.collect())) == [(1, "a"), (3, "b"), (3, "b")]
    failing = {r["id"]: r["rules"] for r in validation.read_quarantine(spark, path).collect()}
    assert failing == {2: ["no_text"], -4: ["no_text", "negative"]}
