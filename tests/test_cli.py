"""End-to-end CLI tests using real input and output files. All people and orders are fictional."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import append_rows
from tidemill import cli
from tidemill.plans.orders.files import OrderFileIngestor
from tidemill.sources.store import TableStore


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout without spaces."""

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def files(tmp_path):
    def write_files(contents):
        for name, text in contents.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_text(text)

    return write_files


def read_output(folder):
    return "".join(path.read_text() for path in folder.rglob("part-*"))


def test_produce_and_consume_orders_writes_each_order_once(run, files, tmp_path):
    order = "7,Ada,ada@shop.example,Lamp,1,9.5,today,Elm,pending"
    files({"in/a.csv": f"header\n{order}\njunk\n", "in/b.tmp": f"header\n{order}\n"})
    run("produce-orders @in @topic @state --min-age 1")
    files({"in/a.csv": f"header\n{order}\njunk\n1{order}\n"})
    run("produce-orders @in @topic @state --min-age 0")
    run("consume-orders @topic @out")
    assert read_output(tmp_path / "out").count('{"order_id":7,') == 1
    assert read_output(tmp_path / "out").count('{"order_id":17,') == 1


def test_ingest_sales_routes_files_by_extension(run, files, tmp_path):
    files(
        {
            "in/a.csv": "header\nAda,30,elm,lamp,2.5,2,\n",
            "in/b.json": '[\n  {"name": "Bo", "price": 1.10,\n "quantity": 3}\n]\n',
            "in/c.txt": "Cy||||4|1|\n",
            "in/d.log": "Dee||||4|1|\n",
        }
    )
    append_rows(tmp_path, "sales_orders", [])
    run("ingest-sales @in @sales_orders.parquet @out --min-age 0")
    sales = read_output(tmp_path / "out/tables/sales").splitlines()
    assert sorted(sale.rpartition(":")[2] for sale in sales) == [
        "3.30}",
        "4.00}",
        "5.00}",
    ]


def test_customer_files_are_loaded_and_merged(run, files):
    files({"initial.csv": "a,b,c,d,e,f,g,h,i\n1,Ada,,,,,4/1/2025,,1\n"})
    files({"update.csv": "a,b,c,d,e,f\n1,Ada,,,,\n2,Bo,,,,\n"})
    run("load-customers @initial.csv @out")
    audit = run(
        "merge-customers @update.csv 2025-05-24 @out --skip-unchanged --min-age 0"
    )
    assert "|1|2|" in audit


def test_clean_cafe_cleans_point_of_sale_export(spark, run, files, tmp_path):
    files({"till.csv": "a,b,c,d,e,f,g,h\nT1,Tea,2,ERROR,,Cash,,2024-03-01\nT2,Tea\n"})
    assert "|typed|total_spent|double|1|1|0|" in run("clean-cafe @till.csv @out")
    run("clean-cafe @till.csv @out")
    [_, current_uri], [_, unused_uri] = (
        run("locate @out").split(),
        run("locate @out --unused").split(),
    )
    assert (
        TableStore(spark, tmp_path / "out").read("misshapen_lines").first()[-1]
        == "T2,Tea"
    )
    [_, sale] = read_output(Path(urlparse(current_uri).path)).splitlines()
    assert (
        sale == "T1,Tea,2.0,1.5,3.0,Cash,Unknown,2024-03-01,Spring"
        and unused_uri < current_uri
    )


def test_strict_conversion_fails_on_truncated_line(spark, run, files, tmp_path, capsys):
    valid_csv = "a,b,c,d,e,f,g,h\nT1,Tea,2,1.5,3,Cash,,2024-03-01\n"
    files({"cut.csv": f"{valid_csv}T2,Tea,2\n", "sound.csv": valid_csv})
    with pytest.raises(SystemExit, match="refused"):
        run("convert-cafe @cut.csv @out")
    assert "|misshapen_line|T2,Tea,2|1|" in capsys.readouterr().out.replace(" ", "")
    assert not TableStore(spark, tmp_path / "out").snapshot()
    run("convert-cafe @sound.csv @out")
    assert len(TableStore(spark, tmp_path / "out").read("typed_sales").columns) == 8


def test_collect_orders_records_file_ingestion_stats(spark, run, files, tmp_path):
    files({"in/a.csv": "header\n\né\n", "in/b.tmp": "header\n"})
    run("collect-orders @in @state --min-age 0")
    stats_df = OrderFileIngestor(spark, tmp_path / "in", tmp_path / "state").account()
    assert stats_df.collect() == [("a.csv", "stored", 1, 3, 8)]


def test_builds_warehouse_from_extract_and_filters_report_by_quarter(run, small_tables):
    assert "|sellers|seller_id|" in run(
        f"extract-sources {small_tables} @copy --portions 2"
    )
    run("refresh-warehouse @copy @warehouse --buckets 2")
    output = run("report shipping_route_report @warehouse --year 2024 --quarter 2")
    assert {line[:8] for line in output.splitlines() if line.startswith("|2")} == {
        "|2024|2|"
    }


def test_report_departments_prints_summary(run, files):
    files({"staff.txt": "header\n1,Ada,Sales,Lead,10,Elm,,4,1\n"})
    assert "|Sales|1|10.0|" in run("report-departments @staff.txt @out")


def test_extracted_articles_support_similarity_search(run, files):
    texts = {"a": "tide mill", "b": "wind pump", "c": "wind mill"}
    files(
        {
            f"in/{name}.html": f"<title>{name}</title>\n<p>{text}"
            for name, text in texts.items()
        }
    )
    run("extract-articles @in @articles")
    assert "|1|3|c|0.5|" in run("find-similar @articles 1 @scores --top 1")


def test_gradebook_update_lookup_and_removal(run, files, tmp_path):
    files(
        {
            "rosters/a.csv": "header\nAda,s1,[80]\n",
            "grades/g.csv": "header\ns1,100\ns2,1\n",
        }
    )
    run("update-gradebook @grades @out --rosters @rosters --min-age 0")
    assert 's1,a.csv,Ada,"[80,100]",90.00,A' in read_output(
        tmp_path / "out/tables/gradebook"
    )
    assert "unknown_student" in read_output(tmp_path / "out/tables/rejected")
    files({"grades/g.csv": "header\ns1,60\n", "ids.txt": "s1\n"})
    run("update-gradebook @grades @out --min-age 0")
    assert "|[80,100,60]|80.00|B|" in run("find-students @ids.txt @out")
    assert "|s1|removed|a.csv|0|" in run("remove-students @ids.txt @out")


def test_replay_tracker_processes_overwritten_request_file(spark, run, files, tmp_path):
    files({f"in/{name}/export.jsonl": "" for name in ("users", "projects", "tasks")})
    for name in ("ada", "bo"):
        body = {"username": name, "email": f"{name}@shop.example"}
        request = {"method": "POST", "resource": "users", "body": body}
        files({"in/requests/log.json": json.dumps(request)})
        run("replay-tracker @in @out --min-age 0")
    users_df = TableStore(spark, tmp_path / "out").read("users")
    assert dict(users_df.select("id", "username").collect()) == {1: "ada", 2: "bo"}


def test_query_runs_by_name(run, small_tables):
    assert "|Weekend|" in run(f"query weekend_sales {small_tables}")
    with pytest.raises(SystemExit, match="monthly_sales"):
        run(f"query no_such_query {small_tables}")
