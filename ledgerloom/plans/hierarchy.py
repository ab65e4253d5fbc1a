"""Graph jobs: management chains and spans, linked customers, duplicate candidates.

All of them iterate joins a logarithmic number of rounds (pointer jumping) or
until labels settle, cutting lineage each round.  No graph is collected to the
driver; only the count of rows still changing is.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.lineage import stable, stored
from ledgerloom.plans.common import read_table


def reporting_chains_of(employees: DataFrame) -> DataFrame:
    """Walk ManagerID upward from every employee by pointer jumping.

    Each round a walking employee either lands on a finished walk (and adopts
    its head, adding the hops) or jumps to its target's target, doubling its
    hop count.  After ``ceil(log2(N)) + 1`` rounds a walk still going has
    taken more hops than there are employees and so is in a cycle.
    """
    emp = employees.select("EmployeeID", "ManagerID").where(F.col("EmployeeID").isNotNull())
    n = emp.count()
    known = emp.select(F.col("EmployeeID").alias("_mid")).distinct().withColumn("_exists", F.lit(True))
    # Heads have no manager to look up; a join would send them all to one task.
    led = emp.where(F.col("ManagerID").isNotNull())
    e = led.join(known, led["ManagerID"] == known["_mid"], "left").unionByName(
        emp.where(F.col("ManagerID").isNull()), allowMissingColumns=True)
    done = F.col("ManagerID").isNull() | F.col("_exists").isNull()
    state = stable(e.select(
        "EmployeeID",
        F.when(~done, F.col("ManagerID")).alias("ptr"),
        F.lit(1).cast("long").alias("dist"),
        F.when(F.col("ManagerID").isNull(), "ok").when(F.col("_exists").isNull(), "broken").alias("status"),
        F.when(done, F.col("EmployeeID")).alias("top"),
        F.when(done, F.lit(0)).cast("long").alias("depth"),
    ))
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        if state.where(F.col("status").isNull()).limit(1).count() == 0:
            break
        target = state.select(F.col("EmployeeID").alias("_t"), F.col("ptr").alias("_ptr"),
                              F.col("dist").alias("_dist"), F.col("status").alias("_status"),
                              F.col("top").alias("_top"), F.col("depth").alias("_depth"))
        walking = state.where(F.col("status").isNull())
        lands = F.col("_status").isNotNull()
        previous = state
        state = stable(walking.join(target, walking["ptr"] == target["_t"], "left").select(
            "EmployeeID",
            F.when(~lands, F.col("_ptr")).alias("ptr"),
            F.when(lands, F.col("dist")).otherwise(F.col("dist") + F.col("_dist")).alias("dist"),
            F.col("_status").alias("status"),
            F.col("_top").alias("top"),
            F.when(lands, F.col("dist") + F.col("_depth")).alias("depth"),
        ).unionByName(state.where(F.col("status").isNotNull())))
        previous.unpersist()
    cycle = F.col("status").isNull()
    return state.select(
        "EmployeeID",
        F.when(~cycle, F.col("top")).alias("top_id"),
        F.when(~cycle, F.col("depth")).cast("int").alias("depth"),
        F.when(cycle, F.lit("cycle")).otherwise(F.col("status")).alias("status"),
    )


def employee_reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head reached, levels climbed and broken or circular chains, per employee."""
    return reporting_chains_of(read_table(spark, data_dir, "employees"))


def ancestors_of(employees: DataFrame) -> DataFrame:
    """Every (employee, manager above it, shortest hops) pair, by binary lifting.

    Round k extends every known pair by the ancestor exactly ``2**k`` hops
    above its end, so ``ceil(log2(N))`` rounds reach every ancestor; pairs are
    reduced to their shortest distance each round.  The result has one row
    per employee and manager above it, which is the depth of the hierarchy
    times its size.
    """
    emp = employees.select("EmployeeID", "ManagerID").where(F.col("EmployeeID").isNotNull())
    ids = emp.select(F.col("EmployeeID").alias("_id")).distinct()
    up = emp.join(ids, emp["ManagerID"] == ids["_id"]).select(
        F.col("EmployeeID").alias("node"), F.col("ManagerID").alias("anc"))
    n = emp.count()
    jump = stable(up)
    pairs = stable(up.select(F.col("node").alias("a"), F.col("anc").alias("m"), F.lit(1).cast("long").alias("d")))
    step = 1
    for _ in range(max(1, math.ceil(math.log2(max(n, 2))))):
        ext = pairs.join(jump, pairs["m"] == jump["node"]).select(
            "a", F.col("anc").alias("m"), (F.col("d") + F.lit(step)).alias("d"))
        both = pairs.unionByName(ext).groupBy("a", "m").agg(F.min("d").alias("d"))
        grown = stable(both)
        same = grown.count() == pairs.count()
        pairs.unpersist()
        pairs = grown
        nxt = jump.alias("x").join(jump.alias("y"), F.col("x.anc") == F.col("y.node")).select(
            F.col("x.node").alias("node"), F.col("y.anc").alias("anc"))
        old_jump = jump
        jump = stable(nxt)
        old_jump.unpersist()
        step *= 2
        if same and jump.limit(1).count() == 0:
            break
    return pairs


def management_span_of(employees: DataFrame) -> DataFrame:
    """Direct reports, everyone below, and the deepest shortest walk up, per manager."""
    emp = employees.select("EmployeeID", "ManagerID").where(F.col("EmployeeID").isNotNull())
    direct = emp.where(F.col("ManagerID").isNotNull() & (F.col("ManagerID") != F.col("EmployeeID"))) \
        .groupBy(F.col("ManagerID").alias("EmployeeID")).agg(F.count("*").alias("direct_reports")) \
        .join(emp.select("EmployeeID").distinct(), "EmployeeID", "left_semi")  # some name a manager who is not there
    below = ancestors_of(employees).where(F.col("a") != F.col("m")).groupBy(F.col("m").alias("EmployeeID")).agg(
        F.countDistinct("a").alias("total_reports"), F.max("d").cast("int").alias("max_depth"))
    return direct.join(below, "EmployeeID", "left").select(
        "EmployeeID", "direct_reports", F.coalesce("total_reports", F.lit(0)).cast("bigint").alias("total_reports"),
        "max_depth")


def management_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total reports per manager."""
    return management_span_of(read_table(spark, data_dir, "employees"))


def contact_keys(customers: DataFrame) -> DataFrame:
    """(CustomerID, key) edges from normalised e-mail and National Insurance number."""
    email = F.lower(F.trim(F.col("Email")))
    ni = F.upper(F.regexp_replace(F.col("NationalInsuranceNumber"), r"\s+", ""))
    edges = customers.select("CustomerID", F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(ni != "", F.concat(F.lit("n:"), ni))).alias("_keys"))
    return edges.select("CustomerID", F.explode("_keys").alias("key")).where(
        F.col("key").isNotNull() & F.col("CustomerID").isNotNull()).distinct()


def connected_groups(edges: DataFrame, node: str = "CustomerID", key: str = "key") -> DataFrame:
    """Connected components of a node-key graph: each node's least linked node.

    Min-label propagation through the keys, with a shortcut step (a node
    takes its label's label) that shrinks long chains in few rounds.  Each round
    is stored, so its measured size lets Spark broadcast the labels while they are few.
    ``edges`` is read in every round; store it first if it takes work to derive.
    """
    edges = edges.select(node, key)
    rows = edges.withColumn("label", F.col(node))
    while True:
        lowest = rows.groupBy(key).agg(F.min("label").alias("_low"))
        hooked = stored(rows.join(lowest, key).groupBy(node).agg(
            F.min("label").alias("_old"), F.min("_low").alias("label")))
        if hooked.where(F.col("label") < F.col("_old")).isEmpty():
            return hooked.select(node, "label")
        above = hooked.select(F.col(node).alias("label"), F.col("label").alias("_above"))
        rows = edges.join(hooked.join(above, "label").select(node, F.col("_above").alias("label")), node)


def shared_contact_groups_of(customers: DataFrame) -> DataFrame:
    labels = connected_groups(stored(contact_keys(customers)))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").where(F.col("group_size") >= 2).select(
        "CustomerID", F.col("label").alias("group_id"), "group_size")


def shared_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked directly or transitively by a shared e-mail or NI number."""
    return shared_contact_groups_of(read_table(spark, data_dir, "customers"))


@F.pandas_udf(T.StringType())
def nfc_lower(s: pd.Series) -> pd.Series:
    """Unicode NFC form, lower-cased; accents are kept."""
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower())


def _normal_name(c: Column) -> Column:
    return nfc_lower(F.trim(c))


def duplicate_customer_candidates_of(customers: DataFrame) -> DataFrame:
    """Pairs of different customers sharing normalised first name, last name and birth date.

    Every customer pair inside a blocking key is a reported candidate, so the
    output itself is pairwise; the self-join is on the full blocking key.
    """
    usable = customers.select(
        "CustomerID", _normal_name(F.col("FirstName")).alias("fn"), _normal_name(F.col("LastName")).alias("ln"),
        "DateOfBirth").where(
        F.col("CustomerID").isNotNull() & (F.col("fn") != "") & (F.col("ln") != "") & F.col("DateOfBirth").isNotNull()
    ).distinct()
    a, b = usable.alias("a"), usable.alias("b")
    pairs = a.join(b, ["fn", "ln", "DateOfBirth"]).where(F.col("a.CustomerID") < F.col("b.CustomerID")).select(
        F.col("a.CustomerID").alias("customer_a"), F.col("b.CustomerID").alias("customer_b"), "DateOfBirth").distinct()
    email = F.lower(F.trim(F.col("Email")))
    emails = customers.select("CustomerID", email.alias("e")).where(F.col("e").isNotNull() & (F.col("e") != "")) \
        .distinct()
    ea = emails.select(F.col("CustomerID").alias("customer_a"), "e")
    eb = emails.select(F.col("CustomerID").alias("customer_b"), "e")
    shared = pairs.select("customer_a", "customer_b").distinct().join(ea, "customer_a").join(
        eb, ["customer_b", "e"]).select("customer_a", "customer_b").distinct().withColumn("shares_email", F.lit(True))
    return pairs.join(shared, ["customer_a", "customer_b"], "left").select(
        "customer_a", "customer_b", "DateOfBirth", F.coalesce("shares_email", F.lit(False)).alias("shares_email"))


def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customer ids that look like the same person by name and birth date."""
    return duplicate_customer_candidates_of(read_table(spark, data_dir, "customers"))
