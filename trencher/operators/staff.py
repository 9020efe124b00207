"""Staff, roles and permissions: directory, lookups, head counts, role
policies and an audit of logged actions.

A role carries its permissions as a list.  Roles are a small catalogue;
employees grow with the business and are listed with the parallel numbering.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trencher.operators.paging import number_rows, page_of

#: Roles that may take each logged action; None allows every active employee.
ALLOWED_ROLES = {
    "created": None,
    "confirmed": ("owner", "branch lead", "shift lead", "front desk"),
    "cancelled": ("owner", "branch lead"),
}
#: Permission that each logged action needs.
NEEDED_PERMISSION = {"created": "bookings.add", "confirmed": "bookings.edit", "cancelled": "bookings.edit"}


def _with_role(employees: DataFrame, roles: DataFrame) -> DataFrame:
    return employees.join(roles.select("role_id", "role_name"), "role_id", "left")


def _granted(permissions: Column | str) -> Column:
    """A role's permissions, each once and without nulls; empty if there are none."""
    return F.coalesce(F.array_compact(F.array_distinct(permissions)), F.array().cast("array<string>"))


def employee_directory(
    employees: DataFrame,
    roles: DataFrame,
    role_id: int | None = None,
    active: bool | None = None,
    search: str | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Employees with role name, newest first, paged; optional role, active and pattern filters.

    The search matches name, username or phone with ``%`` and ``_`` as
    wildcards, case folded.
    """
    rows = employees
    if role_id is not None:
        rows = rows.filter(F.col("role_id") == F.lit(role_id))
    if active is not None:
        rows = rows.filter(F.col("is_active") == F.lit(active))
    if search:
        pattern = f"%{search}%"
        rows = rows.filter(
            F.coalesce(F.col("full_name").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("username").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("phone").ilike(pattern), F.lit(False))
        )
    numbered = number_rows(_with_role(rows, roles), [F.col("created_at").desc(), F.col("employee_id").asc()])
    return numbered.select(
        "employee_id", "full_name", "username", "phone", "email", "shift", "hired_on", "is_active", "created_at",
        "role_name", "position", page_of(F.col("position"), page_size).alias("page"),
    )


def active_employees(employees: DataFrame, roles: DataFrame, keys: DataFrame) -> DataFrame:
    """Active employees with role name, looked up by ``username`` or ``employee_id``."""
    active = employees.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    by_name = active.join(keys.select("username").filter(F.col("username").isNotNull()), "username", "left_semi")
    by_id = active.join(keys.select("employee_id").filter(F.col("employee_id").isNotNull()), "employee_id", "left_semi")
    return _with_role(by_name.unionByName(by_id).distinct(), roles)


def role_headcounts(roles: DataFrame, employees: DataFrame) -> DataFrame:
    """Active employees per role, empty roles kept, numbered by role name."""
    counts = employees.filter("is_active").groupBy("role_id").agg(F.count(F.lit(1)).alias("active_employees"))
    return roles.join(counts, "role_id", "left").select(
        "role_id",
        "role_name",
        F.coalesce("active_employees", F.lit(0)).cast("bigint").alias("active_employees"),
        F.row_number().over(Window.orderBy("role_name", "role_id")).alias("position"),
    )


def employee_permissions(employees: DataFrame, roles: DataFrame) -> DataFrame:
    """Each employee with role name and the role's permissions, sorted; an empty list if there are none."""
    held = roles.select("role_id", "role_name", F.array_sort(_granted("permissions")).alias("permissions"))
    return employees.join(held, "role_id", "left").select(
        "employee_id", "full_name", "role_id", "role_name", _granted("permissions").alias("permissions")
    )


def apply_role_policy(roles: DataFrame, policy: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """``roles`` with the permissions that ``policy`` gives the roles it names, and those held before.

    A role mapped to None gets every permission that any role held before.
    Names that no role held before grant nothing.
    """
    # All roles' permissions beside each role: the catalogue has a handful of rows.
    everything = _granted(F.flatten(F.collect_list(_granted("permissions")).over(Window.partitionBy(F.lit(1)))))
    after = F.col("permissions")
    for name, wanted in policy.items():
        named = F.col("everything") if wanted is None else F.array_intersect("everything", F.array(*map(F.lit, wanted)))
        after = F.when(F.col("role_name") == name, named).otherwise(after)
    return roles.withColumn("everything", everything).select(
        "role_id", "role_name", after.alias("permissions"), F.col("permissions").alias("held_before")
    )


def grant_changes(applied: DataFrame) -> DataFrame:
    """Each grant of an applied policy as kept, added or removed."""
    before, after = _granted("held_before"), _granted("permissions")
    grants = applied.select(
        "role_id", F.explode(F.array_union(before, after)).alias("permission"), "role_name", before.alias("b"), after.alias("a")
    )
    change = (
        F.when(~F.array_contains("b", F.col("permission")), "added")
        .when(~F.array_contains("a", F.col("permission")), "removed")
        .otherwise("kept")
    )
    return grants.select("role_id", "permission", "role_name", change.alias("change"))


def access_audit(booking_history: DataFrame, employees: DataFrame, roles: DataFrame) -> DataFrame:
    """For each logged staff action: may the role take it, and does the role hold the permission today.

    Unknown and inactive employees may do nothing.  Repeated log rows count once.
    """
    actions = (
        booking_history.filter(F.col("employee_id").isNotNull() & F.col("action").isin(*ALLOWED_ROLES))
        .select("history_id", "booking_id", "employee_id", "action")
        .dropDuplicates(["history_id"])
    )
    people = (
        employees.filter("is_active")
        .select("employee_id", "role_id", F.lit(True).alias("known"))
        .join(roles.select("role_id", "role_name", "permissions"), "role_id", "left")
    )
    allowed, held = F.lit(False), F.lit(False)
    for action, names in ALLOWED_ROLES.items():
        fits = F.col("known") if names is None else F.col("role_name").isin(*names)
        allowed = F.when(F.col("action") == action, fits).otherwise(allowed)
        needed = F.array_contains(_granted("permissions"), NEEDED_PERMISSION[action])
        held = F.when(F.col("action") == action, needed).otherwise(held)
    return actions.join(people, "employee_id", "left").select(
        "history_id", "booking_id", "employee_id", "action", "role_name",
        F.coalesce(allowed, F.lit(False)).alias("role_allowed"),
        F.coalesce(held, F.lit(False)).alias("permission_held"),
    )


# Reference SQL (DuckDB, tables registered as views).
EMPLOYEE_DIRECTORY_SQL = """
WITH rows AS (
  SELECT e.*, r.role_name, row_number() OVER (ORDER BY e.created_at DESC, e.employee_id) AS position
  FROM employees e LEFT JOIN roles r USING (role_id))
SELECT employee_id, full_name, username, phone, email, shift, hired_on, is_active, created_at, role_name,
       position, CAST(ceil(position / 20.0) AS BIGINT) AS page
FROM rows
"""

ROLE_HEADCOUNTS_SQL = """
SELECT r.role_id, r.role_name,
       (SELECT count(*) FROM employees e WHERE e.role_id = r.role_id AND e.is_active) AS active_employees,
       row_number() OVER (ORDER BY r.role_name, r.role_id) AS position
FROM roles r
"""

EMPLOYEE_PERMISSIONS_SQL = """
SELECT e.employee_id, e.full_name, e.role_id, r.role_name,
       coalesce(list_sort(list_distinct(r.permissions)), []) AS permissions
FROM employees e LEFT JOIN roles r USING (role_id)
"""

ACCESS_AUDIT_SQL = """
SELECT DISTINCT h.history_id, h.booking_id, h.employee_id, h.action, r.role_name,
       e.employee_id IS NOT NULL AND (
         h.action = 'created'
         OR coalesce(r.role_name IN ('owner', 'branch lead'), false)
         OR h.action = 'confirmed' AND coalesce(r.role_name IN ('shift lead', 'front desk'), false)) AS role_allowed,
       coalesce(list_contains(r.permissions, CASE h.action WHEN 'created' THEN 'bookings.add' ELSE 'bookings.edit' END),
                false) AS permission_held
FROM booking_history h
LEFT JOIN employees e ON e.employee_id = h.employee_id AND e.is_active
LEFT JOIN roles r ON r.role_id = e.role_id
WHERE h.employee_id IS NOT NULL AND h.action IN ('created', 'confirmed', 'cancelled')
"""
