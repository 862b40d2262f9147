"""Test the CLI end to end, from loading synthetic CSV files to querying the store with SQL."""

import json

import pytest

from tests.samples import HEADER
from tillbook.cli import main
from tillbook.plans.summaries import get_stored_totals
from tillbook.streaming.feed import file_audit

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def output(capsys):
    """Return a helper that runs a CLI command, asserts success and returns its stdout."""

    def run_cli(*args) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_cli


def test_load_and_query_end_to_end(store, tmp_path, output):
    csv_path = tmp_path / "shop.csv"
    rules_path = tmp_path / "rules.json"
    csv_path.write_text(f"{HEADER}\n1,2.1.2025,C1,male,30,toys,2,10.25,0\n")
    rules_path.write_text(json.dumps({"date_formats": ["d.M.yyyy"]}))

    assert "|ok " in output("check", csv_path)
    assert "|null_required|sale_date " in output("rejects", csv_path)
    output(
        "load",
        store.root,
        csv_path,
        "--rules",
        rules_path,
        "--run-time",
        "2025-01-03T08:00",
    )
    assert "2025-01-03 08:00:00" in output("report", store.root)
    assert "|Toys " in output("dashboard", store.root)
    assert "|N/A " in output(
        "dashboard", store.root, "--category", "Toys", "--months", 2, 3
    )
    assert "|revenue " in output("view", store.root, "--gender", "Male")
    output("star", store.root)
    assert "exports/sales_summary.csv" in output("status", store.root)
    assert "|20.5 " in output("sql", store.root, "SELECT sum(total_amount) FROM sales")
    assert output("checkpoint", store.root) == "2025-01-02\n"
    assert output("checkpoint", store.root, "--set", "2024-12-31") == "2024-12-31\n"
    rules_path.write_text(json.dumps({"age": [40, 50]}))
    output("revalidate", store.root, "--rules", rules_path)
    assert "|age " in output(
        "sql", store.root, "SELECT failed_fields FROM quarantined_sales"
    )


def test_watch_compact_and_correct_commands(store, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, ids, price in (("a.csv", [1], 10), ("b.csv", [1, 2], 7)):
        lines = [
            f'{txn_id},2025-01-02,C1,male,30,"two\nlines",1,{price},0' for txn_id in ids
        ]
        (input_dir / name).write_text("\n".join([HEADER, *lines]))
        output("watch", store.root, input_dir)
    assert get_stored_totals(store) == (2, 17)
    assert file_audit(store).read().count() == 2

    output("compact", store.root, "--max-writes", 1)
    assert len(store.sales.current_folders()) == 1
    output("correct", store.root, input_dir)
    assert get_stored_totals(store) == (2, 14)


def test_lists_and_runs_builtin_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "run_history: The logged runs" in capsys.readouterr().out
    args = ["query", "run_history", awkward_dir, "--output", str(tmp_path / "result")]
    assert main(args) == 0
    assert spark.read.parquet(args[-1]).count() == 36
    assert main(args) == 1


def test_failures_return_nonzero_exit_code(store, tmp_path, caplog):
    assert main(["load", store.root, str(tmp_path / "absent.csv")]) == 1
    assert main(["query", "no_such_query", str(tmp_path)]) == 1
    assert "No input at" in caplog.text
    with pytest.raises(SystemExit):
        main(["checkpoint", store.root, "--set", "yesterday"])
