"""Bucketed caches: equal to the rewritten ones, and only the incoming rows move."""

from rollcall.operators import caches, profiles
from rollcall.plans import jobs
from rollcall.sources import clustered
from rollcall.sources.tables import Tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_grown_caches_equal_rewritten_ones(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    want = jobs.cache_refresh_job(spark, root)
    got = jobs.cache_growth_job(spark, root, scratch, 4)
    assert got.columns == want.columns and rows(got) == rows(want)
    n = spark.table(jobs.clustered_caches(spark, scratch, 4)["character_names"]).count()
    assert rows(jobs.cache_growth_job(spark, root, scratch, 4)) == rows(want)  # a repeated run changes nothing
    assert spark.table(jobs.clustered_caches(spark, scratch, 4)["character_names"]).count() == n


def test_batches_in_turn_and_the_stored_side_stays(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    tables = jobs.clustered_caches(spark, f"{scratch}/it's", 4)
    middle = t.responses.selectExpr("percentile(response_seq, 0.5)").first()[0]
    for part in (f"response_seq <= {middle}", f"response_seq > {middle}"):
        jobs.grow_caches(profiles.normalize_profiles(t.responses.where(part)), tables)
    found = profiles.normalize_profiles(t.responses)
    none = spark.table(tables["character_names"]).limit(0)
    assert rows(spark.table(tables["character_names"])) == rows(caches.upsert_characters(none, found))
    got = caches.current_memberships(spark.table(tables["character_outfit"]))
    assert rows(got) == rows(caches.latest_memberships(found))

    incoming = spark.range(100).selectExpr("id", "'a' as name", "1 as faction_id", "1 as world_id")
    plan = clustered.absent(incoming, tables["character_names"], "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
