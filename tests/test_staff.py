"""Staff operators on small tables built here; the names are made up for the test."""

from __future__ import annotations

import datetime as dt

from trencher.operators import staff
from trencher.sources import schemas


def test_role_policy(spark):
    roles = spark.createDataFrame(
        [(1, "owner", ["a", "b"]), (2, "cashier", ["b", "c", "c", None]), (3, "kitchen", ["d"]), (4, "trainee", None)], schemas.ROLES
    )
    applied = staff.apply_role_policy(roles, {"owner": None, "cashier": ["a", "b", "unknown"], "trainee": ["a"]})
    got = {(r.role_id, r.permission): r.change for r in staff.grant_changes(applied).collect()}
    assert got == {
        (1, "a"): "kept", (1, "b"): "kept", (1, "c"): "added", (1, "d"): "added",
        (2, "a"): "added", (2, "b"): "kept", (2, "c"): "removed", (3, "d"): "kept", (4, "a"): "added",
    }


def test_staff_lookups(spark):
    created = dt.datetime(2024, 1, 1)
    # Made-up staff for the test.
    people = [(1, "lan", 1, True), (2, "minh", 2, True), (3, "hoa", 2, False), (4, "khoa", None, True)]
    employees = spark.createDataFrame(
        [(i, name, name, role, None, None, None, None, active, created + dt.timedelta(days=i)) for i, name, role, active in people], schemas.EMPLOYEES
    )
    roles = spark.createDataFrame([(1, "owner", ["bookings.edit"]), (2, "front desk", ["bookings.add", None])], schemas.ROLES)
    listed = staff.employee_directory(employees, roles, active=True, page_size=2).orderBy("position").collect()
    assert [(r.employee_id, r.page) for r in listed] == [(4, 1), (2, 1), (1, 2)]
    assert [r.employee_id for r in staff.employee_directory(employees, roles, search="m_nh").collect()] == [2]
    keys = spark.createDataFrame([("hoa", None), (None, 2), ("nobody", None)], "username string, employee_id bigint")
    assert [r.employee_id for r in staff.active_employees(employees, roles, keys).collect()] == [2]
    log = spark.createDataFrame(
        [(1, 1, created, "cancelled", None, 1), (2, 1, created, "cancelled", None, 2), (3, 1, created, "created", None, 4), (4, 1, created, "created", None, 3)],
        schemas.BOOKING_HISTORY,
    )
    audit = {r.history_id: (r.role_allowed, r.permission_held) for r in staff.access_audit(log, employees, roles).collect()}
    assert audit == {1: (True, True), 2: (False, False), 3: (True, False), 4: (False, False)}
