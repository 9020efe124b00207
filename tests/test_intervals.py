"""Interval logic: boundary cases around one booking, bucketed join equals brute force,
and the floor views against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.oracle import assert_matches
from trencher.operators import intervals, occupancy
from trencher.plans import jobs
from trencher.sources import schemas

DAY = dt.datetime(2026, 7, 1)


def at(hh, mm=0):
    return DAY.replace(hour=hh, minute=mm)


def booking(booking_id, starts_at, status="confirmed", table_id=1):
    row = dict.fromkeys(schemas.BOOKINGS.fieldNames())
    row.update(booking_id=booking_id, table_id=table_id, starts_at=starts_at, status=status, party_size=2,
               channel="online", created_at=starts_at, updated_at=starts_at, token=f"tok-{booking_id}",
               guest_name=f"Guest {booking_id}")
    return tuple(row[f] for f in schemas.BOOKINGS.fieldNames())


def table(table_id=1, status="free", seats=4, area_id=1):
    return (table_id, area_id, f"T{table_id:02d}", seats, None, status, 1, None)


PROBE_TIMES = [(13, 59), (14, 0), (16, 0), (16, 1), (17, 29), (17, 30), (19, 59), (20, 0), (20, 1)]
# (T1 conflict, T2 free, T4, T5 finds it, T6, T7 minutes) for one confirmed booking at 18:00.
EXPECTED = {
    (13, 59): (False, True, "free", True, "free", None),
    (14, 0): (False, True, "free", True, "free", 240.0),
    (16, 0): (False, False, "free", True, "free", 120.0),
    (16, 1): (True, False, "free", True, "free", 119.0),
    (17, 29): (True, False, "free", True, "free", 31.0),
    (17, 30): (True, False, "occupied", True, "reserved", 30.0),
    (19, 59): (True, False, "occupied", True, "reserved", -119.0),
    (20, 0): (False, False, "free", True, "free", None),
    (20, 1): (False, True, "free", False, "free", None),
}


@pytest.fixture(scope="module")
def one_booking(spark):
    b = spark.createDataFrame([booking(1, at(18))], schemas.BOOKINGS)
    t = spark.createDataFrame([table()], schemas.DINING_TABLES)
    a = spark.createDataFrame([(1, "Hall", None)], schemas.AREAS)
    probes = spark.createDataFrame(
        [(at(h, m), 1, 2, None) for h, m in PROBE_TIMES], schemas.PROBES
    )
    return b, t, a, probes


def test_boundaries_around_one_booking(spark, one_booking):
    b, t, a, probes = one_booking
    free = {r.probe_at: r.is_free for r in intervals.slot_is_free(probes, b).collect()}
    avail = {r.probe_at for r in intervals.available_tables(probes, t, a, b).collect()}
    status6 = {r.probe_at: r.status for r in intervals.table_status_at(probes, t, b).collect()}
    minutes = {r.probe_at: r.minutes_until for r in intervals.booking_at(probes, b).collect()}
    for (h, m), (conflict, t2_free, t4, t5, t6, t7) in EXPECTED.items():
        p = at(h, m)
        assert (p not in avail) == conflict, (h, m)
        assert free[p] == t2_free, (h, m)
        live = occupancy.live_table_status(t, b, p).collect()[0].live_status
        assert live == t4, (h, m)
        nxt = occupancy.next_booking(t, b, p).collect()[0].booking_id
        assert (nxt == 1) == t5, (h, m)
        assert status6[p] == t6, (h, m)
        assert minutes[p] == t7, (h, m)


def test_blocked_table_ranks_differ(spark):
    b = spark.createDataFrame([booking(1, at(18))], schemas.BOOKINGS)
    t = spark.createDataFrame([table(status="locked")], schemas.DINING_TABLES)
    probes = spark.createDataFrame([(at(18), 1, None, None)], schemas.PROBES)
    assert occupancy.live_table_status(t, b, at(18)).collect()[0].live_status == "locked"
    assert intervals.table_status_at(probes, t, b).collect()[0].status == "reserved"


def test_back_to_back_bookings_do_not_overlap(spark):
    b = spark.createDataFrame(
        [booking(1, at(18)), booking(2, at(20)), booking(3, at(21, 59)), booking(4, at(19), status="cancelled"),
         booking(5, at(18, 30), table_id=2)],
        schemas.BOOKINGS,
    )
    pairs = {(r.booking_id_a, r.booking_id_b, r.gap_minutes) for r in intervals.booking_overlaps(b).collect()}
    assert pairs == {(2, 3, 119)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 24 * 60 // 5)), min_size=0, max_size=40))
def test_bucketed_overlaps_equal_brute_force(spark, rows):
    data = [booking(i + 1, DAY + dt.timedelta(minutes=5 * m), table_id=tbl) for i, (tbl, m) in enumerate(rows)]
    b = spark.createDataFrame(data, schemas.BOOKINGS)
    got = {(r.booking_id_a, r.booking_id_b) for r in intervals.booking_overlaps(b).collect()}
    want = {
        (x[0], y[0])
        for x in data
        for y in data
        if x[0] < y[0] and x[5] == y[5] and abs(x[7] - y[7]) < dt.timedelta(hours=2)
    }
    assert got == want


CASES = [
    (jobs.booking_overlaps, intervals.BOOKING_OVERLAPS_SQL),
    (jobs.live_table_status, occupancy.LIVE_TABLE_STATUS_SQL),
    (jobs.live_status_counts, occupancy.LIVE_STATUS_COUNTS_SQL),
    (jobs.next_booking, occupancy.NEXT_BOOKING_SQL),
    (jobs.floor_plan, occupancy.FLOOR_PLAN_SQL),
    (jobs.delete_blockers, occupancy.DELETE_BLOCKERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_available_tables_without_party_size_or_area(spark):
    b = spark.createDataFrame([booking(1, at(18), table_id=1)], schemas.BOOKINGS)
    t = spark.createDataFrame([table(1, seats=2), table(2, seats=8, area_id=2), table(3, status="maintenance")],
                              schemas.DINING_TABLES)
    a = spark.createDataFrame([(1, "Hall", None), (2, "Garden", None)], schemas.AREAS)
    probes = spark.createDataFrame([(at(18), None, None, None), (at(18), None, 6, 2)], schemas.PROBES)
    got = sorted((r.seats, r.table_id) for r in intervals.available_tables(probes, t, a, b).collect())
    assert got == [(8, 2), (8, 2)]


def test_delete_unblocked_tables_and_customers(spark):
    b = spark.createDataFrame(
        [booking(1, at(18), status="confirmed", table_id=1), booking(2, at(18), status="completed", table_id=2)],
        schemas.BOOKINGS,
    ).withColumn("customer_id", F.when(F.col("booking_id") == 1, F.lit(7)).otherwise(F.lit(8)).cast("bigint"))
    t = spark.createDataFrame([table(1), table(2), table(3)], schemas.DINING_TABLES)
    c = spark.createDataFrame([(7, "A", None, None, None, None, None, dt.datetime(2025, 1, 1), None, False),
                               (8, "B", None, None, None, None, None, dt.datetime(2025, 1, 1), None, False)],
                              schemas.CUSTOMERS)
    blockers = occupancy.delete_blockers(c, t, b, "2026-07-01")
    req = spark.createDataFrame([(1,), (2,), (9,)], "table_id bigint")
    report, left = occupancy.delete_unblocked(t, req, blockers, "table", "table_id", "confirmed_from_today")
    assert sorted(tuple(r) for r in report.collect()) == [(1, False, "confirmed_from_today"), (2, True, None)]
    assert sorted(r.table_id for r in left.collect()) == [1, 3]
    creq = spark.createDataFrame([(7,), (8,)], "customer_id bigint")
    creport, _ = occupancy.delete_unblocked(c, creq, blockers, "customer", "customer_id")
    assert sorted(tuple(r) for r in creport.collect()) == [(7, False, "active_booking"), (8, True, None)]
