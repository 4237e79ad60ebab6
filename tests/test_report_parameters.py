"""Parameters of the reports: chosen clusters, given centres, chosen batches."""

from basketlens.plans import jobs, modeling


def test_cluster_points_keeps_chosen_clusters(spark, data_root):
    folder = f"{data_root}/sf0.001"
    every = modeling.cluster_points_table(spark, folder)
    chosen = modeling.cluster_points_table(spark, folder, clusters=[2])
    assert {r.cluster for r in chosen.collect()} <= {2}
    assert chosen.count() == every.where("cluster = 2").count()


def test_assign_clusters_with_given_centres(spark, data_root):
    folder = f"{data_root}/sf0.001"
    # One centre only: every customer goes to it; a fourth centre has no name.
    one = modeling.assign_clusters_table(spark, folder, centres=((0.0, 0.0, 0.0),))
    assert {(r.cluster, r.segment) for r in one.collect()} == {(0, "Casual")}
    far = ((9.0, 9.0, 9.0),) * 3 + ((0.0, 0.0, 0.0),)
    four = modeling.assign_clusters_table(spark, folder, centres=far)
    assert {(r.cluster, r.segment) for r in four.collect()} == {(3, "Unknown")}


def test_ingest_chosen_batches(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stored = jobs.ingest_clean_table(spark, folder, batches=["past"])
    assert {r.batch_name for r in stored.select("batch_name").distinct().collect()} == {"past"}
    everything = jobs.ingest_clean_table(spark, folder)
    assert everything.count() > stored.count()


def test_insights_segments_equal_trained_segments(spark, data_root):
    folder = f"{data_root}/sf0.001"
    trained = {r.customerid: r.segment for r in modeling.train_segments_table(spark, folder).collect()}
    insights = modeling.customer_insights_table(spark, folder).collect()
    assert {r.customerid: r.segment for r in insights} == trained
    saved = {r.customerid: (r.segment, r.predicted_spend)
             for r in modeling.score_with_saved_models_table(spark, folder).collect()}
    assert saved == {r.customerid: (r.segment, r.predicted_spend) for r in insights}
