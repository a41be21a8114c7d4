"""Checks of jobs whose results have no reference statement: brute force, laws and round trips."""

from __future__ import annotations

import io
import os
import zipfile
from collections import defaultdict, deque

import duckdb
import numpy as np
from pyspark.sql import functions as F

from aerolith.jobs import cleaning, models, network
from aerolith.operators import graph
from aerolith.sources.csv import read_csv_files


def _blobs(tables_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT path, content FROM read_parquet('{os.path.join(tables_dir, 'archive_blobs.parquet')}')"
    ).fetchall()


def _python_members(tables_dir):
    out = {}
    for path, content in _blobs(tables_dir):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for info in z.infolist():
            if info.filename.endswith(".csv"):
                lines = z.read(info).decode("utf-8").splitlines()
                out[(path, info.filename)] = (lines[0], sum(1 for x in lines[1:] if x.strip()))
    return out


def _edges(spark, tables_dir):
    return [
        (r.src, r.dst, r.w)
        for r in graph.weighted_edges(cleaning.clean_flights(spark, tables_dir)).collect()
    ]


def test_pagerank_matches_power_iteration(spark, small_dir):
    edges = _edges(spark, small_dir)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
        out[ix[a]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    got = {row.AirportID: row.rank for row in network.airport_pagerank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[ix[v]]) < 1e-8


def test_components_and_hops_match_breadth_first_search(spark, small_dir):
    flights = cleaning.clean_flights(spark, small_dir)
    links = [
        (r.OriginAirportID, r.DestAirportID)
        for r in flights.where("OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL")
        .select("OriginAirportID", "DestAirportID").distinct().collect()
    ]
    nbrs = defaultdict(set)
    for a, b in links:
        nbrs[a].add(b)
        nbrs[b].add(a)
    expected = {}
    for start in nbrs:
        if start in expected:
            continue
        seen, todo = {start}, deque([start])
        while todo:
            for y in nbrs[todo.popleft()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        low = min(seen)
        for v in seen:
            expected[v] = low
    got = {r.AirportID: r.component for r in network.route_components(spark, small_dir).collect()}
    assert got == expected

    edges = _edges(spark, small_dir)
    out = defaultdict(int)
    arcs = defaultdict(set)
    for a, b, w in edges:
        out[a] += w
        arcs[a].add(b)
    hub = min(out, key=lambda v: (-out[v], v))
    dist, todo = {hub: 0}, deque([hub])
    while todo:
        x = todo.popleft()
        for y in arcs[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    got = {r.AirportID: r.hops for r in network.hops_from_hub(spark, small_dir).collect()}
    assert got == dist


def test_approximations_hold_their_bounds(spark, small_dir):
    flights = cleaning.clean_flights(spark, small_dir)
    exact = {
        r.Operating_Airline: r.n
        for r in flights.groupBy("Operating_Airline").agg(F.countDistinct("OriginAirportID", "DestAirportID").alias("n"))
        .collect() if r.Operating_Airline is not None
    }
    got = {r.Operating_Airline: r.routes_estimate for r in network.approx_distinct_routes_by_carrier(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v

    totals = defaultdict(list)
    for r in flights.collect():
        d = [getattr(r, c) for c in ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")]
        if r.DepTime is not None and any(x is not None for x in d):
            totals[int(r.DepTime / 100)].append(sum(x for x in d if x is not None))
    for r in network.approx_delay_quantiles_by_hour(spark, small_dir).collect():
        values = sorted(totals[r.DepTimeHour])
        n = len(values)
        assert r.delayed_flights == n
        for q, got_v in ((0.5, r.p50), (0.9, r.p90)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got_v]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_clusters_are_used_and_stable(spark, small_dir):
    from aerolith.jobs.analysis import delay_by_origin_airport

    pts = {
        r.OriginAirportID: np.array([r[c] or 0.0 for c in r.__fields__[3:]])
        for r in delay_by_origin_airport(spark, small_dir).collect()
        if r.OriginAirportID is not None
    }
    got = {r.OriginAirportID: r.cluster for r in models.airport_delay_clusters(spark, small_dir).collect()}
    k = min(5, len({tuple(v) for v in pts.values()}))
    assert set(got) == set(pts) and set(got.values()) == set(range(k))
    means = {c: np.mean([pts[a] for a in pts if got[a] == c], axis=0) for c in range(k)}
    for a, v in pts.items():
        own = ((v - means[got[a]]) ** 2).sum()
        assert all(own <= ((v - m) ** 2).sum() + 1e-9 for m in means.values())


def test_arrival_delay_model_beats_mean_by_half(spark, small_dir):
    from aerolith.operators.models import delay_lines, fit_arrival_delay, rmse

    lines = delay_lines(cleaning.dedup_full_row(spark, small_dir))
    _, predicted = fit_arrival_delay(lines)
    train_mean = lines.where(F.col("FlightDate") < F.lit("2022-07-01")).agg(F.avg("ArrDelay")).first()[0]
    base = predicted.agg(F.sqrt(F.avg(F.pow(F.col("ArrDelay") - F.lit(train_mean), 2)))).first()[0]
    assert rmse(predicted) <= 0.5 * base


def test_saved_model_keeps_its_measure(spark, scratch):
    from pyspark.ml import Pipeline, PipelineModel
    from aerolith.operators.models import save_model

    path = os.path.join(scratch, "model")
    save_model(Pipeline(stages=[]).fit(spark.range(1)), path, "auc", 0.75)
    assert PipelineModel.load(f"{path}/model").stages == []
    assert [tuple(r) for r in spark.read.parquet(f"{path}/quality").collect()] == [("auc", 0.75)]


def test_csv_reader_binds_by_header_name(spark, scratch):
    # Made-up files for the test: two column orders, padded names, a trailing comma.
    a = os.path.join(scratch, "a one.csv")
    b = os.path.join(scratch, "b (2).csv")
    with open(a, "w") as fh:
        fh.write('"Year","  Month","Cancelled",\n2021,3,1.00,\n2021,4,"",\n')
    with open(b, "w") as fh:
        fh.write('"Cancelled","Year","Month"\n0.00,2022,5\n,2022,6\n')
    df = read_csv_files(spark, [a, b], ["Year", "Month", "Cancelled", "Distance"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == sorted(
        [
            (a, "2021", "3", "1.00", None),
            (a, "2021", "4", "", None),
            (b, "2022", "5", "0.00", None),
            (b, "2022", "6", None, None),
        ]
    )


def _zip_folder(tables_dir: str, scratch: str) -> str:
    """The stored archives as files in a folder of their own."""
    folder = os.path.join(scratch, "input")
    os.makedirs(folder)
    for path, content in _blobs(tables_dir):
        with open(os.path.join(folder, os.path.basename(path)), "wb") as fh:
            fh.write(content)
    return folder


def test_warehouse_rejects_broken_references_in_turn(spark, scratch):
    from aerolith.plans import warehouse as w

    def rows(table, *values):
        known = w.TABLES[table].schema
        return spark.createDataFrame([tuple(v.get(n) for n in known.names) for v in values], known)

    path = os.path.join(scratch, "warehouse")
    sources = {
        w.AREAS: rows(w.AREAS, {"Wac": 1, "WacSeqID2": 1, "IsLatest": True}, {"Wac": 1, "WacSeqID2": 2, "IsLatest": False}),
        w.AIRPORTS: rows(w.AIRPORTS, {"AirportID": 10, "AirportWac": 1}, {"AirportID": 11, "AirportWac": 9}, {"AirportID": 12}),
        w.CARRIERS: rows(w.CARRIERS, {"UniqueCarrier": "AA", "WAC": 1}, {"UniqueCarrier": "AA", "WAC": 1}),
        w.FLIGHTS: rows(
            w.FLIGHTS,
            {"OriginAirportID": 10, "DestAirportID": 12, "Operating_Airline": "AA"},
            {"OriginAirportID": 11, "DestAirportID": 10, "Operating_Airline": "aa"},
            {},
            {},
        ),
        w.TRAFFIC: rows(w.TRAFFIC),
    }
    counts = {r[0]: tuple(r)[1:] for r in w.load_warehouse(spark, sources, path).collect()}
    assert counts == {
        w.AREAS: (2, 1, 1, 0),
        w.AIRPORTS: (3, 2, 0, 1),
        w.CARRIERS: (2, 1, 1, 0),
        w.FLIGHTS: (4, 3, 0, 1),
        w.TRAFFIC: (0, 0, 0, 0),
    }
    rejects = {r.table_name: r for r in spark.read.parquet(f"{path}/rejects").collect()}
    assert rejects[w.FLIGHTS].broken == ["flight_origin", "flight_carrier"] and '"OriginAirportID":11' in rejects[w.FLIGHTS].row
    assert rejects[w.AIRPORTS].broken == ["airport_area"] and len(rejects) == 2
    assert spark.read.parquet(f"{path}/{w.AREAS}").first().WacSeqID2 == 1
