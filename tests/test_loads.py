"""Review dates, the content of rejected rows, and columns that a job leaves out."""

import json

import pytest

from emporium.plans import delivery
from emporium.sources.loads import LoadedTables, load_table

COLUMNS = (
    "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, "
    "review_creation_date string, review_answer_timestamp string"
)


def test_purged_reviews_keep_what_arrived(spark, tmp_path):
    # Made-up reviews: dates with a line break at the end, and an answer time that is none.
    good, answer = "2018-01-02 03:04:05", "soon"
    rows = [
        (str(i), "o", 5, "", None, date, answer)
        for i, date in enumerate([good, good + "\n", good + "\r", good + "\r\n", "2018-02-30 00:00:00"])
    ]
    rows.append(("0", "o", 1, "", "again", good, answer))
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(f"{tmp_path}/reviews.parquet")
    result = load_table(spark, str(tmp_path), "reviews")
    assert [r.review_id for r in result.kept.collect()] == ["0"]
    rejects = {(r.key_value, r.reason): json.loads(r.raw_row) for r in result.rejects.collect()}
    assert len(rejects) == 5
    assert rejects["3|o", "invalid_date"] == dict(zip([c.split()[0] for c in COLUMNS.split(", ")], rows[3]))
    assert rejects["0|o", "duplicate_key"]["review_comment_title"] == ""


def test_review_scores_do_not_read_texts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = delivery.late_delivery_review_scores_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "review_score" in plan and "review_comment" not in plan
    t = LoadedTables(spark, folder)
    narrow = t.columns("reviews", ["order_id", "review_score"]).collect()
    assert sorted(narrow, key=repr) == sorted(t["reviews"].select("order_id", "review_score").collect(), key=repr)


@pytest.mark.parametrize("name", ["purchase_orders", "reviews"])
def test_a_load_that_knows_the_repeated_keys_shuffles_no_rows(spark, data_root, tmp_path, name):
    folder = f"{data_root}/odd"
    staged, plain = LoadedTables(spark, folder), LoadedTables(spark, folder)
    staged.stage(str(tmp_path), [name])
    for part in ("kept", "rejects"):
        got, want = getattr(staged.result(name), part), getattr(plain.result(name), part)
        assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
