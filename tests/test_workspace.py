"""Written tables: built once, reused after a restart, crashed writes ignored."""

from __future__ import annotations

from reelstat.plans.workspace import Workspace


def test_table_is_built_once_and_reused_by_a_new_process_view(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    ws = Workspace(spark, str(scratch / "ws"))
    assert ws.table("numbers", build).count() == 5
    assert ws.table("numbers", build).count() == 5
    # A fresh workspace object on the same folder, as after a restart.
    again = Workspace(spark, str(scratch / "ws"))
    assert again.table("numbers", build).count() == 5
    assert len(calls) == 1


def test_a_write_without_success_marker_is_not_read(spark, scratch):
    root = scratch / "ws"
    crashed = root / "numbers" / "attempt-crashed"
    crashed.mkdir(parents=True)
    # Files of a write that never committed.
    spark.range(3).write.parquet(str(crashed / "data"))
    ws = Workspace(spark, str(root))
    assert ws.committed_path("numbers") is None
    assert ws.table("numbers", lambda: spark.range(7)).count() == 7
    assert crashed.exists()


def test_partitioned_tables_prune_by_value(spark, scratch):
    ws = Workspace(spark, str(scratch / "ws"))
    df = ws.table(
        "labelled",
        lambda: spark.range(10).selectExpr("id", "IF(id < 3, 'a', 'b') AS part"),
        partition_by="part",
    )
    assert df.where("part = 'a'").count() == 3


def test_inputs_with_new_files_get_a_new_workspace(spark, scratch):
    folder = scratch / "input"
    spark.range(3).write.parquet(str(folder / "t.parquet"))
    first = Workspace.for_inputs(spark, {"t": str(folder / "t.parquet")})
    spark.range(4).write.mode("append").parquet(str(folder / "t.parquet"))
    second = Workspace.for_inputs(spark, {"t": str(folder / "t.parquet")})
    grown = Workspace.for_inputs(spark, {}, growing={"t": str(folder / "t.parquet")})
    grown_again = Workspace.for_inputs(spark, {}, growing={"t": str(folder / "t.parquet")})
    assert first.root != second.root
    assert grown.root == grown_again.root


def test_a_file_added_deep_below_an_input_gives_a_new_workspace(spark, scratch):
    path = str(scratch / "input" / "t.parquet")
    spark.range(3).selectExpr("id", "2003 AS y", "1 AS m").write.partitionBy("y", "m").parquet(path)
    first = Workspace.for_inputs(spark, {"t": path})
    assert Workspace.for_inputs(spark, {"t": path}).root == first.root
    spark.range(4).write.mode("append").parquet(f"{path}/y=2003/m=1")
    assert Workspace.for_inputs(spark, {"t": path}).root != first.root


def test_a_new_version_of_stored_tables_gives_a_new_workspace(spark, scratch, monkeypatch):
    first = Workspace.for_inputs(spark, {})
    monkeypatch.setattr("reelstat.plans.workspace.STORED_VERSION", -1)
    assert Workspace.for_inputs(spark, {}).root != first.root
