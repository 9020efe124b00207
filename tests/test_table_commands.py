"""Table-status commands against a serial model, and the tables they write.  All commands are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.test_changes import at, booking
from trencher.operators import table_commands
from trencher.plans import maintenance
from trencher.sources import schemas
from trencher.sources.tables import load_table, write_table

COMMANDS = "seq long, at timestamp_ntz, table_id long, status string, version int, employee_id long, device long"


def serial(commands, tables, bookings):
    """Commands one by one: seq -> (accepted, reason, new_status, new_version, completed_booking_id)."""
    state = {t: [status, version] for t, (status, version) in tables.items()}
    seen, waiting, out = {}, sorted(bookings, key=lambda b: (b[1], b[0])), {}
    for seq, when, table, status, version, _, device in sorted(commands):
        if table not in state:
            out[seq] = False, "unknown_table", None, None, None
            continue
        current, done, reason = state[table], None, None
        rests_on = version if version is not None else current[1] if device is None else seen.get((table, device), tables[table][1])
        if rests_on != current[1]:
            reason = "stale_version"
        elif status not in ("free", "locked", "maintenance"):
            reason = "bad_status"
        else:
            current[0], current[1] = status, current[1] + 1
            if status == "free":
                held = [b for b in waiting if b[2] == table and b[1] - dt.timedelta(minutes=30) <= when < b[1] + dt.timedelta(hours=2)]
                if held:
                    waiting.remove(held[0])
                    done = held[0][0]
        seen[table, device] = current[1]
        out[seq] = reason is None, reason, current[0], current[1], done
    return out


@pytest.mark.parametrize("named", [0, 0.5])
def test_commands_match_a_serial_model(spark, named):
    rng = random.Random(4)
    tables = {t: ("locked", rng.randint(1, 9)) for t in range(1, 6)}
    held = [(i, at(10) + dt.timedelta(minutes=15 * rng.randint(0, 50)), rng.randint(1, 5)) for i in range(60)]
    commands = [
        (seq, at(9) + dt.timedelta(minutes=2 * seq), rng.choice([1, 1, 1, 2, 3, 4, 5, 6]), rng.choice(["free", "free", "locked", "occupied", None]),
         rng.randint(1, 30) if rng.random() < named else None, None, rng.choice([1, 2, 3, None]))
        for seq in range(400)
    ]
    dining = spark.createDataFrame([(t, 1, f"T{t}", 4, None, *tables[t], None) for t in tables], schemas.DINING_TABLES)
    bookings = spark.createDataFrame([booking(i, s, table_id=t) for i, s, t in held], schemas.BOOKINGS)
    result = table_commands.set_table_status(dining, bookings, spark.createDataFrame(commands, COMMANDS))
    expected = serial(commands, tables, held)
    got = {r.seq: (r.accepted, r.reason, r.new_status, r.new_version, r.completed_booking_id) for r in result.report.collect()}
    assert got == expected
    last = {table: expected[seq][2:4] for seq, _, table, *_ in commands if table in tables}
    assert {r.table_id: (r.status, r.version) for r in result.dining_tables.collect()} == last
    done = {e[4] for e in expected.values()} - {None}
    assert done and {r.booking_id for r in result.bookings.filter("status = 'completed'").collect()} == done
    assert result.audit.count() == sum(e[0] for e in expected.values())


def test_written_tables(spark, scratch_dir):
    """Two commands rest on the same version: the second is refused, and all four tables say so."""
    write_table(spark.createDataFrame([(1, 1, "T01", 4, None, "reserved", 5, None)], schemas.DINING_TABLES), scratch_dir, "dining_tables")
    write_table(spark.createDataFrame([booking(7, at(18), status="confirmed")], schemas.BOOKINGS), scratch_dir, "bookings")
    commands = spark.createDataFrame([(1, at(19), 1, "free", 5, 3, None), (2, at(19, 5), 1, "locked", 5, 4, None)], COMMANDS)
    out = f"{scratch_dir}/after"
    report = maintenance.apply_table_commands(spark, scratch_dir, commands, out=out)
    assert [tuple(r) for r in report.orderBy("seq").collect()] == [
        (1, 1, True, None, "free", 6, 7), (2, 1, False, "stale_version", "free", 6, None)]
    table = load_table(spark, out, "dining_tables").first()
    assert (table.status, table.version) == ("free", 6)
    ended = load_table(spark, out, "bookings").first()
    assert (ended.status, ended.updated_at) == ("completed", at(19)) and "01/07/2026 19:00" in ended.note
    audit = spark.read.parquet(f"{out}/audit_log.parquet").collect()
    assert [(a.employee_id, a.entity_id, a.at) for a in audit] == [(3, 1, at(19))] and "reserved" in audit[0].detail
