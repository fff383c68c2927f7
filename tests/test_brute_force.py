"""Queries without a SQL statement of their result, checked against brute-force
Python over the same rows, bounds from their definitions, or exact round trips."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatlens.operators import comments, estimates, flows, versions
from chatlens.plans import incremental, jobs
from chatlens.sources.typed import load_chats, read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return pq.read_table(os.path.join(folder, "chat_exports.parquet")).to_pylist()


def test_comment_groups_match_python_folding(spark, folder, rows):
    want_chats, want_variants = Counter(), defaultdict(set)
    for r in rows:
        if r["room_status"] == "RESOLVED" and r["closed_by"] == "System":
            c = r["closing_comment"]
            key = None if c is None else " ".join(unicodedata.normalize("NFKC", c).casefold().split())
            want_chats[(r["client_id"], key)] += r["room_code"] is not None
            if c is not None:
                want_variants[(r["client_id"], key)].add(c)
    got = {(r.client_id, r.comment_key): (r.chats, r.variants) for r in jobs.closing_comment_groups(spark, folder).collect()}
    want = {k: (n, len(want_variants[k])) for k, n in want_chats.items()}
    assert got == want


def test_step_importance_is_the_pagerank_fixed_point(spark, folder):
    trans = flows.flow_step_transitions(load_chats(spark, folder))
    ranks = jobs.flow_step_importance(spark, folder).collect()
    edges = defaultdict(Counter)
    for r in trans.collect():
        edges[r.client_id][(r.from_step, r.to_step)] += r.transitions
    got = defaultdict(dict)
    for r in ranks:
        got[r.client_id][r.step] = (r.rank, r.out_weight)
    assert set(got) == set(edges)
    for client, w in edges.items():
        nodes = sorted({s for pair in w for s in pair})
        idx = {s: i for i, s in enumerate(nodes)}
        n = len(nodes)
        m = np.zeros((n, n))
        out = np.zeros(n)
        for (a, b), v in w.items():
            out[idx[a]] += v
        for (a, b), v in w.items():
            m[idx[b], idx[a]] += v / out[idx[a]]
        for j in range(n):
            if out[j] == 0:
                m[:, j] = 1.0 / n
        exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
        assert set(got[client]) == set(nodes)
        for s in nodes:
            rank, weight = got[client][s]
            assert abs(rank - exact[idx[s]]) < 1e-6
            assert weight == out[idx[s]]
        assert abs(sum(v[0] for v in got[client].values()) - 1) < 1e-6


def _latest_brute(rows):
    best, count = {}, Counter()
    for r in rows:
        if r["room_code"] is None:
            continue
        k = (r["client_id"], r["room_code"])
        count[k] += 1
        order = (r["exported_at"], r["file_name"])
        if k not in best or order > best[k]:
            best[k] = order
    return {k: (*best[k], count[k]) for k in best}


def test_latest_versions_match_brute_force(spark, folder, rows):
    got = {(r.client_id, r.room_code): (r.exported_at, r.file_name, r.versions)
           for r in jobs.latest_chat_versions(spark, folder).collect()}
    assert got == _latest_brute(rows)


def test_incremental_merge_resumes_and_ignores_reruns(spark, folder, rows, scratch_dir):
    raw = read_table(spark, folder, "chat_exports")
    state = f"{scratch_dir}/state"
    cut = sorted(r["exported_at"] for r in rows)[len(rows) // 2]
    assert incremental.merge_next(spark, raw, state, up_to=cut)
    # A fresh start on the same state continues from the snapshot; nothing is merged twice.
    assert incremental.merge_next(spark, raw, state)
    assert not incremental.merge_next(spark, raw, state)
    got = {(r.client_id, r.room_code): (r.exported_at, r.file_name, r.versions)
           for r in incremental.current_table(spark, state).collect()}
    assert got == _latest_brute(rows)


def test_approx_unique_users_within_five_percent(spark, folder):
    exact = {(r.client_id, r.month): r.unique_users for r in jobs.monthly_chat_summary(spark, folder).collect()}
    for r in jobs.approx_unique_users(spark, folder).collect():
        want = exact[(r.client_id, r.month)]
        assert abs(r.approx_users - want) <= 0.05 * want


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    chats = load_chats(spark, folder)
    from chatlens.operators.reports import agent_chat_filter

    values = defaultdict(list)
    for r in chats.filter(agent_chat_filter() & F.col("first_response_sec").isNotNull()).select(
            "client_id", F.month("ended_at").alias("m"), "first_response_sec").collect():
        values[(r.client_id, r.m)].append(r.first_response_sec)
    for r in jobs.approx_first_response_quantiles(spark, folder).collect():
        vs = sorted(values[(r.client_id, r.month)])
        n = len(vs)
        assert r.measured == n
        tol = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_frequent_comments_meet_their_guarantees(spark, folder, rows):
    counts, kept = defaultdict(Counter), Counter()
    for r in rows:
        if r["closed_by"] == "System" and r["closing_comment"] is not None:
            counts[r["client_id"]][r["closing_comment"]] += 1
            kept[r["client_id"]] += 1
    got = {(r.client_id, r.closing_comment): r for r in jobs.approx_frequent_comments(spark, folder).collect()}
    for client, cs in counts.items():
        n = kept[client]
        for c, f in cs.items():
            if f >= 0.01 * n:
                assert (client, c) in got
            if f < 0.005 * n:
                assert (client, c) not in got
    for (client, c), r in got.items():
        f, n = counts[client][c], kept[client]
        assert r.kept_rows == n and f - 0.005 * n <= r.est_count <= f


def test_audit_sample_is_reproducible_and_sized(spark, folder, rows):
    a = sorted(tuple(r) for r in jobs.chat_audit_sample(spark, folder).collect())
    b = sorted(tuple(r) for r in estimates.chat_audit_sample(
        read_table(spark, folder, "chat_exports").repartition(7)).collect())
    assert a == b
    pop = defaultdict(set)
    for r in rows:
        if r["room_status"] == "RESOLVED" and r["room_code"] is not None:
            pop[r["client_id"]].add(tuple(sorted((k, str(v)) for k, v in r.items())))
    sizes = Counter(r[0] for r in a)
    for client, p in pop.items():
        n = len(p)
        assert abs(sizes[client] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_forecast_covers_each_client_horizon(spark, folder):
    fc = jobs.chat_volume_forecast(spark, folder)
    per = fc.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_chats").alias("lo")).collect()
    assert per and all(r.n == 28 and r.lo >= 0 for r in per)


def test_merging_moves_each_row_once(spark, folder, scratch_dir):
    raw, state = read_table(spark, folder, "chat_exports"), f"{scratch_dir}/state"
    incremental.merge_next(spark, raw, state)
    merged = versions.merge_versions(spark.read.parquet(f"{state}/run-00001/delta"), raw)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    read = incremental.current_table(spark, state).select("room_code", "versions")
    assert "closing_comment" not in read._jdf.queryExecution().executedPlan().toString()
