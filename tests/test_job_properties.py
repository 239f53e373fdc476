"""Jobs without reference SQL, checked against exact versions, brute force or round trips."""

import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators.trees import load_trees
from churnlens.plans import jobs
from churnlens.sources.tables import read_gbt_trees


def test_approx_unique_counts_within_bounds(spark, small_dir):
    approx = jobs.approx_unique_counts_job(spark, small_dir)
    cats = jobs.unique_categories_job(spark, small_dir)
    brands = jobs.unique_brands_job(spark, small_dir)
    rows = approx.join(cats.withColumnRenamed("n_unique_categories", "c"), "user_id").join(
        brands.withColumnRenamed("n_unique_brands", "b"), "user_id"
    ).collect()
    assert len(rows) == cats.count()
    for col, exact in (("n_unique_categories", "c"), ("n_unique_brands", "b")):
        errs = []
        for r in rows:
            assert (r[col] is None) == (r[exact] is None)
            if r[exact]:
                errs.append(abs(r[col] - r[exact]) / r[exact])
        assert max(errs) <= 0.2
        assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def test_clip_caps_approx_between_quantiles(spark, small_dir):
    from churnlens.operators.enrich import derive_features
    from churnlens.operators.order_stats import exact_quantiles

    approx = {r["column_name"]: r for r in jobs.clip_caps_approx_job(spark, small_dir).collect()}
    derived = derive_features(jobs.history_user_table(spark, small_dir))
    lo = exact_quantiles(derived, list(approx), 0.98)
    hi = exact_quantiles(derived, list(approx), 1.0)
    for name, r in approx.items():
        assert lo[name][0] - 1e-9 <= r["cap"] <= hi[name][0] + 1e-9
        assert r["n_values"] == lo[name][1]


def test_build_train_test_flips_exactly(spark, small_dir):
    table = jobs.build_train_test_job(spark, small_dir)
    cohort = jobs.churn_cohort_snapshot_job(spark, small_dir)
    test_cohort = jobs.test_cohort_snapshot_job(spark, small_dir)
    train = table.filter("split = 'train'")
    assert train.count() == cohort.count()
    assert table.filter("split = 'test'").count() == test_cohort.count()
    diff = train.join(cohort.select("user_id", F.col("churn").alias("orig")), "user_id").filter("churn != orig")
    assert diff.count() == math.floor(0.02 * cohort.count())


def test_run_report_round_trip(spark, small_dir):
    stored = jobs.run_report_job(spark, small_dir)
    report = spark.read.parquet(f"{small_dir}/candidate_report.parquet").dropDuplicates(["run_id", "model"])
    assert stored.count() == report.select("run_id").distinct().count()
    flat = stored.select("run_id", F.explode("candidates").alias("c")).select("run_id", "c.*")
    assert flat.count() == report.count()
    assert flat.exceptAll(report.select(*flat.columns)).count() == 0


def _walk(tree, row):
    node = tree.nodes[0]
    while not node.is_leaf:
        v = row[node.feature]
        left = node.missing_left if v is None else v <= node.threshold
        node = tree.nodes[node.left if left else node.right]
    return node.leaf_value


def test_tree_scores_match_python_traversal(spark, small_dir):
    trees = load_trees(read_gbt_trees(spark, small_dir))
    enriched = jobs.stored_enriched_history(spark, small_dir)
    scores = {r["user_id"]: r["margin"] for r in jobs.score_users_trees_job(spark, small_dir).collect()}
    for row in enriched.collect():
        margin = sum(t.weight * _walk(t, row) for t in trees)
        assert scores[row["user_id"]] == pytest.approx(margin, abs=1e-9)


def test_shap_rows_add_up_and_importance_consistent(spark, small_dir):
    shap = jobs.shap_values_job(spark, small_dir)
    margins = jobs.score_users_trees_job(spark, small_dir)
    sums = shap.groupBy("user_id").agg(F.sum("shap_value").alias("s"), F.count(F.lit(1)).alias("n"))
    joined = sums.join(margins, "user_id").collect()
    assert len(joined) == margins.count()
    for r in joined:
        assert r["n"] == 22
        assert r["s"] == pytest.approx(r["margin"], abs=1e-9)
    imp = {r["feature"]: r["mean_abs_shap"] for r in jobs.shap_importance_job(spark, small_dir).collect()}
    direct = shap.filter("feature != 'base'").groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("m")).collect()
    for r in direct:
        assert imp[r["feature"]] == pytest.approx(r["m"], abs=1e-12)


def test_at_risk_explained_picks_strongest_features(spark, small_dir):
    out = jobs.at_risk_explained_job(spark, small_dir)
    shap = jobs.shap_values_job(spark, small_dir).filter("feature != 'base'")
    rows = out.collect()
    users = {r["user_id"] for r in rows}
    assert len(rows) == 3 * len(users) and len(users) == min(200, jobs.score_users_trees_job(spark, small_dir).count())
    contrib = {}
    for r in shap.filter(F.col("user_id").isin(list(users))).collect():
        contrib.setdefault(r["user_id"], []).append((-abs(r["shap_value"]), r["feature"]))
    for r in rows:
        expected = sorted(contrib[r["user_id"]])[r["feature_rank"] - 1][1]
        assert r["feature"] == expected


def test_evaluate_saved_model_matches_train_test_path(spark, small_dir):
    from churnlens.operators import metrics as M
    from churnlens.plans import cohorts as C

    got = tuple(jobs.evaluate_saved_model_job(spark, small_dir).first())
    tt = C.build_train_test(jobs._events(spark, small_dir), jobs.SETTINGS, flip=False)
    trees = load_trees(read_gbt_trees(spark, small_dir))
    from churnlens.operators.forest import score_with_trees

    scored = score_with_trees(tt.test, trees).join(tt.test.select("user_id", "churn"), "user_id")
    expected = tuple(M.holdout_metrics(scored, 0.10, "future", label="churn").first())
    assert got == expected
