"""Tests for reading line-delimited roster and watchlist files."""

from decimal import Decimal

from tallyhall.plans.settlement import open_accounts
from tallyhall.sources.text_files import read_lines, read_watchlists
from tests.support import collect_sorted_rows


def test_each_roster_line_is_read_verbatim_as_holder_name(spark, tmp_path, out):
    (tmp_path / "names.csv").write_bytes(
        "Doe, Ann\r\n Zoë \r\n\r\nDoe, Ann\nlast".encode()
    )
    accounts_df = open_accounts(
        spark,
        "",
        out,
        roster_files=str(tmp_path / "names.csv"),
        deposit=Decimal("12.5"),
    )
    assert collect_sorted_rows(
        accounts_df, "holder", "opening_id", "cash", "replaced"
    ) == [
        ("", 3, 12.5, 0),
        (" Zoë ", 2, 12.5, 0),
        ("Doe, Ann", 4, 12.5, 1),
        ("last", 5, 12.5, 0),
    ]


def test_each_file_is_read_as_separate_watchlist(spark, tmp_path):
    (tmp_path / "my list.txt").write_text("BBB \n# remark\n")
    (tmp_path / "a%b").write_text("AAA\n")
    assert collect_sorted_rows(read_watchlists(spark, str(tmp_path))) == [
        (1, 1, "AAA"),
        (2, 2, "BBB "),
        (3, 2, "# remark"),
    ]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, setting):
    (tmp_path / "numbers.txt").write_text("\n".join(map(str, range(1, 3001))))
    with setting("spark.sql.files.maxPartitionBytes", 1000), setting(
        "spark.sql.files.openCostInBytes", 0
    ):
        actual = collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_id", "line_text"
        )
    assert actual == [(line_id, str(line_id)) for line_id in range(1, 3001)]
