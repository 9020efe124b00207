"""Customer records that belong to one person."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trencher.functions import expressions as X
from trencher.operators.reconciliation import dialled
from trencher.sources.tables import shared_folder

# White space of any script, in the syntax of Java and of DuckDB.
_SPACE = r"\s\p{Z}"
MAILBOX_PATTERN = rf"^[^@{_SPACE}]+@[^@{_SPACE}]+\.[^@{_SPACE}]+\z"


class MergeResult(NamedTuple):
    report: DataFrame
    customers: DataFrame
    bookings: DataFrame


def mailbox(email: Column | str) -> Column:
    """An email address in lower case without white space around it; null unless it is well formed."""
    address = F.lower(F.regexp_replace(email, rf"^[{_SPACE}]+|[{_SPACE}]+\z", ""))
    return F.when(address.rlike(MAILBOX_PATTERN), address)


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each id in ``links`` (a, b): the smallest id that it is linked with, directly or not.

    Each round offers a node, and the root it has so far, the least root among its
    neighbours, and then its root's own root.  Long chains so shorten by half or more a round.
    """
    shared_folder(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")).checkpoint()
    while True:
        of_neighbour = roots.select(F.col("node").alias("b"), F.col("root").alias("offer"))
        near = both.join(of_neighbour, "b").groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
        hooked = roots.join(near, "node")
        of_root = roots.select(F.col("node").alias("root"), F.col("root").alias("offer"))
        offers = (
            hooked.select("node", "offer")
            .union(hooked.select("root", "offer"))
            .union(roots.join(of_root, "root").select("node", "offer"))
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        moved = roots.join(offers, "node").select("node", F.least("root", "offer").alias("root"), F.col("root").alias("old")).checkpoint()
        roots = moved.select("node", "root")
        if moved.filter("root < old").isEmpty():
            return roots


def merge_customers(customers: DataFrame, bookings: DataFrame) -> MergeResult:
    """Merge undeleted records that share a phone number or an email address, also through others.

    The oldest record stays, merged ones are marked deleted, and their bookings move
    to it.  Each shared contact links its records to the smallest of them rather than in pairs, so a
    number that very many records carry costs one link a record.
    """
    people = customers.filter("NOT is_deleted").select("customer_id", "created_at", "phone", "email")
    contacts = people.select("customer_id", F.explode(F.array_compact(F.array(dialled("phone"), mailbox("email")))).alias("contact"))
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("_last")).filter("b < _last")
    links = contacts.join(shared, "contact").filter("customer_id <> b").select(F.col("customer_id").alias("a"), "b")
    grouped = connected_groups(links)
    oldest = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("customer_id"))
    persons = (
        people.join(grouped, people.customer_id == grouped.node)
        .groupBy("root")
        .agg(F.min_by("customer_id", oldest).alias("kept_id"), F.count(F.lit(1)).alias("group_size"))
    )
    merged = grouped.join(persons, "root").select(F.col("node").alias("customer_id"), "kept_id", "group_size").checkpoint()
    leaving = merged.filter("customer_id <> kept_id").select("customer_id", F.col("kept_id").alias("_kept"))
    left = bookings.join(leaving, "customer_id").groupBy("customer_id").agg(F.count(F.lit(1)).alias("bookings_moved"))
    report = (
        people.select("customer_id")
        .join(merged, "customer_id", "left")
        .join(left, "customer_id", "left")
        .select(
            "customer_id", F.coalesce("kept_id", "customer_id").alias("kept_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("bookings_moved", F.lit(0)).alias("bookings_moved"),
        )
    )
    gone = F.col("is_deleted") | F.col("_kept").isNotNull()
    return MergeResult(
        report,
        customers.join(leaving, "customer_id", "left").withColumn("is_deleted", gone).select(*customers.columns),
        bookings.join(leaving, "customer_id", "left").withColumn("customer_id", F.coalesce("_kept", "customer_id")).select(*bookings.columns),
    )


# Reference SQL (DuckDB, tables registered as views).
MERGE_CUSTOMERS_SQL = rf"""
WITH RECURSIVE people AS (
  SELECT customer_id, created_at, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
         lower(regexp_replace(email, '^[{_SPACE}]+|[{_SPACE}]+\z', '', 'g')) AS address
  FROM customers WHERE NOT is_deleted),
contacts AS (
  SELECT customer_id, CASE WHEN length(digits) = 11 AND digits LIKE '84%' THEN '0' || substr(digits, 3) ELSE digits END AS contact
  FROM people WHERE length(digits) IN (10, 11)
  UNION ALL SELECT customer_id, address FROM people WHERE regexp_matches(address, '{MAILBOX_PATTERN}')),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b ON a.contact = b.contact),
reach AS (SELECT customer_id AS a, customer_id AS b FROM people UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
kept AS (SELECT a AS customer_id, first(b ORDER BY created_at, b) AS kept_id, count(*) AS group_size
         FROM reach JOIN people p ON p.customer_id = b GROUP BY 1),
booked AS (SELECT customer_id, count(*) AS n FROM bookings GROUP BY 1)
SELECT k.customer_id, kept_id, group_size, CASE WHEN k.customer_id = kept_id THEN 0 ELSE coalesce(n, 0) END AS bookings_moved
FROM kept k LEFT JOIN booked b ON b.customer_id = k.customer_id
"""
