"""Loading a folder of CSV files and auditing redeliveries, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from aerolith.operators.column_types import report_column_types
from aerolith.schemas import RAW_COLUMNS, SOURCE_COLUMN
from aerolith.plans.revisions import RevisedFlights

FLIGHT = {"FlightDate": "2021-03-01", "OriginAirportID": "11", "Cancelled": "0.00", "Distance": "922.47"}


def csv_text(columns: list[str], rows: list[dict], end: str = "\n") -> str:
    lines = [",".join(f'"{c}"' for c in columns)]
    lines += [",".join('"' + r.get(c.strip(), "").replace('"', '""') + '"' for c in columns) for r in rows]
    return end.join(lines) + end


def raw_table(spark, rows: list[dict]):
    base = dict.fromkeys([SOURCE_COLUMN, *RAW_COLUMNS]) | FLIGHT | {"Marketing_Airline_Network": "M", "Flight_Number_Marketing_Airline": "7"}
    return spark.createDataFrame([base | r for r in rows], ", ".join(f"{c} string" for c in [SOURCE_COLUMN, *RAW_COLUMNS]))


def test_merged_flights_do_not_depend_on_the_loads(spark, tmp_path):
    lines = raw_table(spark, [
        {SOURCE_COLUMN: "a", "CarrierDelay": "10", "Operating_Airline": "X"},
        {SOURCE_COLUMN: "b", "CarrierDelay": "25", "Operating_Airline": "Y"},  # revised, and in another group
        {SOURCE_COLUMN: "a", "FlightDate": "2021-04-02", "CarrierDelay": "3"},
        {SOURCE_COLUMN: "c", "FlightDate": None, "CarrierDelay": "5"},
        {SOURCE_COLUMN: "c", "Operating_Airline": "Z", "Cancelled": "1"},
    ])
    times = {"a": 1, "b": 3, "c": 2}
    files = spark.createDataFrame([(f, dt.datetime(2021, 5, d)) for f, d in times.items()], "file_path string, modified_at timestamp")
    results = []
    for n, loads in enumerate((["abc"], ["a", "b", "c"], ["b", "ca", "abc"])):
        table = RevisedFlights(spark, str(tmp_path / str(n)))
        counts = [table.load(lines, files.where(F.col("file_path").isin(list(load)))) for load in loads]
        assert sum(counts) == 3
        results.append((sorted(map(str, table.flights().collect())), sorted(map(str, table.totals().collect()))))
        assert table.load(lines, files) == 0
    assert results[0] == results[1] == results[2]
    found = {(r.month, r.Operating_Airline): (r.flights, r.cancelled, r.CarrierMinutes) for r in table.totals().collect()}
    assert found == {(3, "Y"): (1, 0, 25), (4, None): (1, 0, 3)} and table.flights().count() == 3


def test_column_types_of_a_folder(spark, tmp_path):
    files = {
        "a.csv": 'Id, Day ,Size,Size,Note\n1,2021-02-28,1.5,,x\n"+2",,3,7,\n\nId, Day ,Size,Size,Note\n',
        "b.csv": '"Id","Day","Note",""\r\n"3000000000","2021-02-30","",""\r\n',
        "c.csv": "Id,Other\n 5 \n",
        "d.csv": "Id\nId\n",
        "e.csv": "",
    }
    folder = tmp_path / "types"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text, newline="")
    assert {tuple(r) for r in report_column_types(spark, str(folder)).collect()} == {
        ("Id", "double", 3, 2, 1, 0, 0),
        ("Day", "string", 2, 0, 0, 1, 1),
        ("Size", "double", 1, 0, 1, 0, 0),
        ("Note", "string", 2, 0, 0, 0, 2),
        ("Other", "string", 1, 0, 0, 0, 1),
    }
    assert report_column_types(spark, str(folder), lambda path: False).count() == 0
