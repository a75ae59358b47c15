"""Tests for CSV import/export and the CLI. The corrupt fields are synthetic test data."""

from datetime import date

from shelfcast import cli
from shelfcast.plans import exchange
from shelfcast.sources.inputs import read_input
from shelfcast.sources.tables import read_published
from tests.helpers import assert_rows, make_series_lines, write_inputs


def test_invalid_records_are_quarantined_and_counts_reconcile(spark, tmp_path, out):
    expected_verdicts = {
        "order_lines": {
            "Product_Code,Warehouse,Product_Category,Date,Order_Demand": "skipped",
            "P1,W,C,2016-02-03 00:00:00,7": "accepted",
            "P2,W,C,2016/2/3,1,500": "fields",
            "P3,W,C,2016/2/30,5": "date",
            "P4,W,C,2016-02-03 25:00:00,5": "date",
            "": "skipped",
            "P5,W": "fields",
            '"P6,W,C,2016/2/3,5': "fields",
            "P7,W,C,2016/2/3,12.5": "quantity",
        },
        "intermittent_actuals": {
            "row_no,Product_Code,Warehouse,Date,Order_Demand,demand_type": "skipped",
            "1,NA,W,2016-07-01,12.0,": "accepted",
            "2,P,W,2016-07-01,12.5,x": "number",
            f"3,P,W,2016-07-01,{2**63},x": "number",
            "4,P,W,July,12,x": "date",
            "5,P,W,2016-07-01,12": "fields",
        },
        "served_croston": {"Product_Code,forecast": "skipped", "P,1.5": "header"},
    }
    for name, lines in expected_verdicts.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    assert_rows(
        exchange.import_csv_tables(spark, str(tmp_path), out.path),
        [
            ("order_lines", 1, 6, 2),
            ("intermittent_actuals", 1, 4, 1),
            ("served_croston", 0, 1, 1),
        ],
    )
    for name, lines in expected_verdicts.items():
        validated = read_published(spark, f"{out.path}/judged_records/{name}")
        rejected = [
            pair for pair in lines.items() if pair[1] not in ("skipped", "accepted")
        ]
        assert_rows(validated.select("line_text", "verdict").dropna(), rejected)
    lines = read_input(spark, out.path, "order_lines")
    assert_rows(lines, [("P1", "W", "C", date(2016, 2, 3), "7")])
    actuals = read_input(spark, out.path, "intermittent_actuals")
    assert_rows(actuals, [(1, "NA", "W", date(2016, 7, 1), 12, None)])


def test_history_import_splits_files_and_uses_per_file_headers(
    spark, tmp_path, out, configure
):
    folder = tmp_path / "order_history"
    folder.mkdir()
    header = "Product_Code,Warehouse,Product_Category,Date,Order_Demand"
    (folder / "large.csv").write_text(
        f"\ufeff{header}\r\n" + "p,w,c,2016/2/3,5\r\n" * 3000 + "END"
    )
    (folder / "other.csv").write_text(
        ",".join(header.split(",")[::-1]) + "\n9,2016-02-04,c,w,q\n"
    )
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    for _ in range(2):
        history = exchange.import_order_history(spark, str(tmp_path), out.path)
    assert len(history.inputFiles()) > 5
    assert_rows(
        history.groupBy("product_code", "order_date", "order_demand").count(),
        [("p", date(2016, 2, 3), "5", 3000), ("q", date(2016, 2, 4), "9", 1)],
    )
    assert_rows(
        exchange.imported_history(out).quarantine(),
        [("large.csv", None, "END", "fields")],
    )
    audit = read_published(spark, f"{out.path}/history_audit")
    assert_rows(
        audit.groupBy("file_name").sum(), [("large.csv", 3002), ("other.csv", 2)]
    )


def test_cli_passes_typed_options_to_job(spark, tmp_path, out, capsys):
    lines = make_series_lines("a", [1, None, None, 99, None, None, 500])
    data_dir = write_inputs(tmp_path / "data", order_lines=lines)
    save_path = f"{out.path}/saved"
    options = [
        "--cutoff",
        "2015-05-01",
        "--z",
        "0",
        "--lead-months",
        "1.5",
        "--save",
        save_path,
    ]
    cli.main(["lumpy_policy", data_dir, "--out-dir", out.path, *options])
    assert "reorder_point" in capsys.readouterr().out
    assert_rows(
        spark.read.parquet(save_path).select("observations", "reorder_point"), [(2, 75)]
    )
