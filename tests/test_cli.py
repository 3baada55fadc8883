"""End-to-end CLI tests, from ingesting a file-based feed to validating the warehouse."""

from feedmart.cli import main
from feedmart.schemas import FACT, RAW
from feedmart.streaming.unresolved import UNRESOLVED
from tests.comparing import collect_sorted


def test_cli_end_to_end(spark, feed_folder, warehouse, jdbc_url, tmp_path, capsys):
    def run_cli(*args):
        return main(args, spark), capsys.readouterr().out.strip()

    warehouse_args = ("--warehouse", warehouse.location)
    landing_args = ("--landing", str(tmp_path / "landing"))
    feed_args = ("--newest-url", f"{feed_folder}/newest.json")
    feed_args += ("--comic-url", f"{feed_folder}/{{num}}.json")
    refresh_args = ("refresh", *warehouse_args, *landing_args, "--now")
    assert (
        run_cli(
            "poll",
            "--landing",
            str(tmp_path / "polls"),
            *feed_args[:2],
            "--run-id",
            "1",
        )[0]
        == 75
    )
    assert run_cli(
        "fetch", *warehouse_args, *landing_args, *feed_args, "--last", "2"
    ) == (0, "landed 3 responses")
    assert run_cli("backfill", *warehouse_args, *landing_args, "--last", "2") == (
        0,
        "inserted 2, rejected 0",
    )
    assert run_cli("fetch", *warehouse_args, *landing_args, *feed_args) == (
        0,
        "landed 3 responses",
    )
    assert run_cli(*refresh_args, "2024-12-30") == (75, "gate_closed: inserted 0")
    assert run_cli(*refresh_args, "2025-01-01", "--since", "2999-01-01") == (
        75,
        "gate_closed: inserted 0",
    )
    assert run_cli("rebuild", *warehouse_args)[0] == 0
    assert run_cli(*refresh_args, "2025-01-01", "--keep-marts") == (
        0,
        "success: inserted 2",
    )
    assert run_cli("compact", *warehouse_args)[0] == 0
    assert len(warehouse.read(RAW).inputFiles()) == 1
    assert warehouse.read_view("staging").count() == 4
    assert run_cli("check", *warehouse_args, "--now", "2024-12-31")[0] == 1
    assert run_cli("export", *landing_args, "--jdbc-url", jdbc_url) == (
        0,
        "inserted 4, rejected 0",
    )
    incremental_result = run_cli(
        "export", *landing_args, "--jdbc-url", jdbc_url, "--from-mark"
    )
    assert incremental_result == (0, "inserted 0, rejected 0")
    assert run_cli("release", *warehouse_args, *landing_args) == (0, "released 0")
    assert run_cli("repair", *warehouse_args, *landing_args) == (0, "repaired 0")
    assert "Five euros for each letter" in run_cli("describe", *warehouse_args)[1]
    assert collect_sorted(warehouse.read(FACT), "comic_id") == [(1,), (2,), (3,), (5,)]

    stream_args = ("--checkpoint", str(tmp_path / "progress"), "--max-files", "5")
    run_cli("stream", "unresolved", *warehouse_args, *landing_args, *stream_args)
    assert collect_sorted(warehouse.read(UNRESOLVED), "requested_num") == [(4,)]


def test_query_command_writes_parquet(spark, data_dir, tmp_path):
    snapshot_path = str(data_dir / "sf0.001")
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "raw_text_profile",
                "--snapshot",
                snapshot_path,
                "--out",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 5
