import pytest

from tests.builders import to_datetime, make_feed_row, purchase, write_rows
from tillsight.cli import main
from tillsight.maintenance.merchant_directory import MerchantDirectory


@pytest.fixture
def cli(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to a directory of synthetic inputs and returns the exit code and output."""
    write_rows(
        tmp_path / "purchases" / "0.parquet",
        "purchases",
        [purchase(amount=1500, installments=2)],
    )
    write_rows(tmp_path / "feed" / "0.parquet", "purchase_feed", [make_feed_row(1, 1)])
    write_rows(
        tmp_path / "updates" / "0.parquet",
        "merchant_updates",
        [(1, "m2", "New", False, to_datetime("2024-01-01"))],
    )
    (tmp_path / "merchants.csv").write_text("merchant_name,merchant_id\nAcme,m1\n")

    def run(command: str) -> tuple[int, str]:
        exit_code = main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return exit_code, "".join(capsys.readouterr())

    return run


def test_reports(cli, tmp_path):
    command = "reports --purchases @/purchases --merchants @/merchants.csv --output @/out --run-id run_20250301_060000"
    assert "1 purchases; 9 reports written" in cli(command)[1]
    (report_path,) = tmp_path.glob("out/run_20250301_060000/q1_top_merchants/*.csv")
    assert report_path.read_text().splitlines()[1] == 'Jan 2024,1,Acme,"1,500",1'
    assert "0 reports written" in cli(f"{command} --resume")[1]


@pytest.mark.parametrize(
    "command, complaint",
    [
        (
            "reports --purchases @/updates --merchants @/merchants.csv --output @/out",
            "purchase_amount",
        ),
        (
            "reports --purchases @/purchases --merchants @/merchants.csv --output @/out --resume",
            "--run-id",
        ),
        ("stream top-merchants --landing @/purchases --state @/out", "--merchants"),
        ("query nothing --data @ --output @/out", "no query nothing"),
    ],
)
def test_invalid_commands_report_error_and_write_nothing(
    cli, tmp_path, command, complaint
):
    exit_code, output = cli(command)
    assert exit_code == 2 and complaint in output
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "option", ["--default-rate 22.9", "--top-hours 0", "--run-id yesterday"]
)
def test_rejects_invalid_option_values(cli, option):
    with pytest.raises(SystemExit, match="2"):
        cli(
            f"reports --purchases @/purchases --merchants @/merchants.csv --output @/out {option}"
        )


def test_list_and_query(cli, spark, tmp_path, small_dir):
    assert "seasonal_uplift" in cli("list")[1]
    cli(f"query installment_share --data {small_dir} --output @/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


@pytest.mark.parametrize(
    "view, shown", [("files", "merchants.csv"), ("types", "string"), ("rows", "Acme")]
)
def test_inspect_shows_export_details(cli, view, shown):
    assert shown in cli(f"inspect {view} --merchants @/merchants.csv")[1]


@pytest.mark.parametrize(
    "kind, source",
    [
        ("typed-feed", "feed"),
        ("feed-records", "feed"),
        ("sales-rollup", "purchases"),
        ("monthly-purchases", "purchases"),
    ],
)
def test_load_is_idempotent(cli, kind, source):
    command = f"load {kind} --input @/{source} --table @/table --load-id monday --merchants @/merchants.csv"
    assert "load monday applied" in cli(command)[1]
    assert "load monday was applied before" in cli(command)[1]


def test_typed_feed_appends_once_per_load_id(cli, spark, tmp_path):
    for load_id in ("monday", "tuesday", "monday"):
        cli(f"load typed-feed --input @/feed --table @/table --load-id {load_id}")
    purchases_df = spark.read.parquet(f"{tmp_path}/table/purchases")
    assert sorted(row.load_id for row in purchases_df.collect()) == [
        "monday",
        "tuesday",
    ]


def test_merchant_directory_load(cli, spark, tmp_path):
    cli(
        "load merchant-directory --input @/updates --table @/table --load-id monday --merchants @/merchants.csv"
    )
    merchants_df = MerchantDirectory(spark, f"{tmp_path}/table").current()
    assert {row.merchant_name for row in merchants_df.collect()} == {"Acme", "New"}


def test_stream(cli):
    exit_code, output = cli(
        "stream top-merchants --landing @/purchases --state @/job --merchants @/merchants.csv"
    )
    assert exit_code == 0 and "Acme" in output
