"""What large tables need: short rows move, long ones at most once, and nothing large is broadcast."""

import re

from pyspark.sql import functions as F
from chaffsieve.operators.hamming import near_pairs, weigh_near_pairs
from chaffsieve.plans import dedup_jobs, message_jobs
from chaffsieve.plans.corpus import ChatTables, newcomers_of
from chaffsieve.session import path_exists, read_table, stored, stored_alone
from chaffsieve.streaming import jobs as stream_jobs


def physical_plan(df):
    # a plan that has run is printed twice, as it ended and as it began
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]


def test_weighed_pairs_equal_the_listed_ones(spark):
    rows = spark.range(300).select(
        F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("cluster"),
        F.floor(F.col("id") / 3).cast("long").alias("fingerprint"), (F.col("id") % 7 + 1).alias("n"))
    listed = near_pairs(rows, max_distance=3, block_cols=("cluster",), payload=("n",))
    expected = listed.agg(F.sum(F.col("n_a") * F.col("n_b"))).first()[0]
    assert expected > 0
    assert weigh_near_pairs(rows, "n", 3, ("cluster",)).agg(F.sum("pairs")).first()[0] == expected


def test_messages_of_a_batch_are_not_moved_again(spark, small_dir):
    chain = ChatTables(spark, small_dir).chain()
    batch = read_table(spark, small_dir, "chat_arrivals").dropDuplicates(["arrival_id"]).localCheckpoint()
    found = stream_jobs._newcomers(batch, chain).select("arrival_id", "fingerprint")
    assert "Exchange" not in physical_plan(found)
    assert sorted(found.collect()) == sorted(newcomers_of(batch, chain).select("arrival_id", "fingerprint").collect())


def test_admission_makes_words_once(spark, small_dir, monkeypatch):
    plans = []

    class Index:
        def novel(self, fresh):
            plans.append(physical_plan(fresh))
            return fresh

    chain = ChatTables(spark, small_dir).chain()
    monkeypatch.setattr(stream_jobs, "corpus_state", lambda *_: (chain, Index(), ""))
    assert stream_jobs.stream_admission(spark, small_dir).count() > 0
    assert plans and not any("Python" in plan for plan in plans)


def test_steps_of_a_stored_result_are_deleted(spark):
    steps = [stored(spark.range(3), "before")]

    def make():
        steps.append(stored(steps[0].where("id > 0"), "step"))
        return steps[1].where("id > 1")

    result = stored_alone(make, "result")
    assert [path_exists(spark, t._chaffsieve_folder) for t in (*steps, result)] == [True, False, True]
    assert [r.id for r in result.collect()] == [2]


def test_group_summary_keeps_only_its_counts(spark, small_dir, monkeypatch):
    made = []

    def noted(*args):
        made.append(stored_alone(*args))
        return made[-1]

    monkeypatch.setattr(dedup_jobs, "stored_alone", noted)
    rows = dedup_jobs.dedup_summary_by_group(spark, small_dir).collect()
    assert len({r.group_no for r in rows}) == len(rows)
    corpus = message_jobs.fingerprint_corpus(spark, small_dir).count()
    kept, in_groups = (job(spark, small_dir).count() for job in (dedup_jobs.dedup_keep_first, dedup_jobs.dedup_within_groups))
    assert [sum(r[i] for r in rows) for i in (1, 2, 3)] == [corpus, kept, in_groups]
    assert [t.columns for t in made] == [["group_no", "kept_global"], ["group_no", "kept_in_group"]]


def test_only_doubtful_drops_meet_all_kept_neighbours(spark, small_dir, monkeypatch):
    tables = {}

    def noted(df, name="table"):
        tables[name] = stored(df, name)
        return tables[name]

    monkeypatch.setattr(dedup_jobs, "stored", noted)
    found = dedup_jobs.wrong_drop_report(spark, small_dir).count()
    dropped = tables["table"].count() - dedup_jobs.dedup_keep_first(spark, small_dir).count()
    assert found <= tables["unlike"].count() < dropped / 2
