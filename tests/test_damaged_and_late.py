"""Damaged archives and legs past midnight, on made-up rows."""

import io
import zipfile

from aerolith.operators.rotations import operated_legs, rotation_gaps
from aerolith.schemas import RAW_COLUMNS, SOURCE_COLUMN


def archive(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def test_ground_time_past_midnight_and_redelivery(spark):
    def leg(file, date, planned, dep, arr, origin, dest):
        row = dict.fromkeys([SOURCE_COLUMN, *RAW_COLUMNS])
        row |= {SOURCE_COLUMN: file, "Tail_Number": "N1", "FlightDate": date, "CRSDepTime": planned, "DepTime": dep}
        return row | {"ArrTime": arr, "OriginAirportID": origin, "DestAirportID": dest, "Cancelled": "0.00"}

    rows = [
        leg("m.csv", "2021-03-01", "2200", "2200", "0300", "1", "2"),
        leg("m.csv", "2021-03-02", "0800", "0800", "0745", "2", "3"),  # lands farther west
        leg("m.csv", "2021-03-02", "2350", "0020", "0200", "3", "4"),  # leaves after midnight
        leg("m.csv", "2021-03-03", "0900", "0900", "1000", "4", "5"),
    ]
    rows += [r | {SOURCE_COLUMN: "m (copy).csv"} for r in rows] + [rows[3] | {SOURCE_COLUMN: "m_rev1.csv", "DepTime": "0930"}]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [SOURCE_COLUMN, *RAW_COLUMNS]))
    gaps = rotation_gaps(operated_legs(lines)).orderBy("FlightDate", "leg").collect()
    assert [r.ground_minutes for r in gaps] == [300, 995, 450]
    assert all(r.station_match for r in gaps)
