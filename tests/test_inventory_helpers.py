import os


from lakeshore.operators.quality import project_rename
from lakeshore.operators.search import flatten_hits
from lakeshore.session import scratch_path
from lakeshore.sources.stage import lenient_trip_records, list_stage_location, read_stage_lines
from lakeshore.tables import Warehouse


def test_materialize_kinds(spark):
    wh = Warehouse.scratch(spark, "m")
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert wh.materialize(df, wh.table("analytics", "e"), "ephemeral") is df
    wh.materialize(df, wh.table("analytics", "model_view"), "view")
    assert spark.table("model_view").count() == 1
    stored = wh.materialize(df, wh.table("analytics", "t"), "table")
    assert [tuple(r) for r in stored.collect()] == [(1, "a")]


def test_project_rename_with_dotted_names(spark):
    df = spark.createDataFrame([("p1", "n", "t")], ["id", "name", "reviews.title"])
    out = project_rename(df, {"id": "doc_id", "reviews.title": "title"})
    assert out.columns == ["doc_id", "title"] and tuple(out.first()) == ("p1", "t")


def test_flatten_hits_keeps_order(spark):
    responses = spark.createDataFrame(
        [(1, [{"fields": {"doc_id": "b", "title": "B"}}, {"fields": {"doc_id": "a", "title": "A"}}])],
        "query_id long, hits array<struct<fields: struct<doc_id: string, title: string>>>")
    rows = [tuple(r) for r in flatten_hits(responses, ["doc_id", "title"], keys=["query_id"]).collect()]
    assert sorted(rows) == [(1, 1, "b", "B"), (1, 2, "a", "A")]


def test_stage_files_read_and_listed(spark):
    folder = scratch_path(spark, "stage")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    # Made-up trip records for the test.
    with open(os.path.join(local, "a.csv"), "w") as f:
        f.write('60,2024-03-01 08:15:22,,1,"Dock, 1",40.7,-74.0\n61,x\n')
    listed = list_stage_location(spark, folder).collect()
    assert len(listed) == 1 and listed[0]["file_size"] == os.path.getsize(os.path.join(local, "a.csv"))
    lines = read_stage_lines(spark, folder)
    kept = lenient_trip_records(lines).collect()
    assert len(kept) == 1 and kept[0]["start_station_name"] == "Dock, 1"
