"""Checks written by the user, and the ingest run from a command line.

All sales here are made up for the tests.
"""

import json

import pytest

from shelfwise.__main__ import main
from shelfwise.sources import raw_table
from test_raw_table_and_loads import keys

HEADER = ("SaleID,ProductID,ProductName,Brand,Category,RetailerID,RetailerName,Channel,Location,"
          "Quantity,Price,Date\n")


def test_ingest_command(spark, tmp_path, capsys):
    first, second = tmp_path / "first.csv", tmp_path / "second.csv"
    first.write_text(HEADER + "1,1,kettle,acme,home,7,shop,Online,,2,1.5,2024-01-05\n"
                              "2,1,kettle,acme,home,7,shop,Offline,Ghent,2,1.5,2024-01-05\n")
    second.write_text(HEADER + '3,1,"ket\ntle",acme,home,7,shop,Online,,2,1.5,2024-02-05\n')
    table = f"{tmp_path}/raw"

    def run(*arguments):
        code = main(["ingest", "--table", table, *arguments])
        return code, json.loads(capsys.readouterr().out.splitlines()[-1])["rows_loaded"]

    assert run("--csv", str(first), "--replace-table") == (0, 2)
    assert run("--csv", str(second), "--multiline") == (0, 1)
    assert run("--csv", str(second), "--multiline") == (1, 0)  # its sale is stored by now
    assert keys(raw_table.read(spark, table)) == [1, 2, 3]
    assert run("--csv", str(first), "--replace-table", "--filter-column", "Channel",
               "--filter-value", "Online") == (0, 1)
    assert keys(raw_table.read(spark, table)) == [1]
    with pytest.raises(SystemExit):
        main(["ingest", "--table", table])
