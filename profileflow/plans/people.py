"""The people behind the rows of the keyed user table: how their number grows, and which ids are the same person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profileflow import schemas
from profileflow.plans.graph import connected_components, stored

#: What ties ids together: two ids that ever had the same email, or the same phone, are one person.
CONTACTS = ("email", "phone")


def user_growth(users: DataFrame) -> DataFrame:
    """(country, month, new_users, total_users): users registered in and up to each month, for every month in which anyone could have.

    Rows that are equal in all but their id are one user. The country is what
    follows the last comma and space of the address, null where there is none.
    Users without a registration month are left out.
    """
    people = users.select(*schemas.TABLE_COLUMNS[1:]).distinct()
    country = F.when(F.contains("address", F.lit(", ")), F.substring_index("address", ", ", -1))
    # Months are numbered, so that those without a new user can be filled in.
    month = F.regexp_extract("registered_date", r"^([0-9]{4})-(0[1-9]|1[0-2])", 1).try_cast("int") * 12 + F.substring("registered_date", 6, 2).try_cast("int") - 1
    new = people.select(country.alias("country"), month.alias("month")).where("month is not null")
    new = new.groupBy("country", "month").agg(F.count(F.lit(1)).alias("new_users"))
    span = new.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    every = new.select("country").distinct().crossJoin(F.broadcast(span))
    every = every.select("country", F.explode(F.sequence("first", "last")).alias("month"), F.lit(0).cast("bigint").alias("new_users"))
    monthly = new.unionByName(every).groupBy("country", "month").agg(F.sum("new_users").alias("new_users"))
    so_far = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return monthly.select("country", name.alias("month"), "new_users", F.sum("new_users").over(so_far).alias("total_users"))


def link_ids(tables: list[DataFrame], contacts: tuple[str, ...] = CONTACTS) -> DataFrame:
    """(id, person, ids): which ids of the `tables` belong to one person, directly or through other ids.

    `tables` hold an `id` and the `contacts`; overwritten rows count as well.
    `person` is the smallest id of a group, `ids` the size of the group. Null
    and blank contacts tie nothing, and rows without an id are left out. Each
    id is tied to the smallest one that shares a contact with it, never to all
    others, so a contact that very many ids share makes one row for each.
    """
    seen = reduce(DataFrame.unionByName, [t.select("id", *contacts) for t in tables]).where("id is not null")
    # Nulls of one contact must not hide the other: each (id, contact, value) is a row of its own.
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("contact"), F.col(c).alias("value")) for c in contacts])).alias("tie")
    ties = stored(seen.select("id", rows).select("id", "tie.*").where("trim(value) != ''").distinct(), "ties")
    shared = ties.groupBy("contact", "value").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    edges = ties.join(shared, ["contact", "value"]).select(F.col("least").alias("a"), F.col("id").alias("b"))
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    groups = groups.join(sizes, "component").select(F.col("node").alias("id"), "component", "ids")
    found = seen.select("id").distinct().join(groups, "id", "left")
    return found.select("id", F.coalesce("component", "id").alias("person"), F.coalesce("ids", F.lit(1)).cast("bigint").alias("ids"))
