"""Give each new product the first free code among ``x``, ``x(1)``, ``x(2)``, ...

Rows are served in order; a code is taken when a stored product has it or an
earlier row received it. Comparison is exact. A code that already ends in
``(1)`` is plain text: ``a(1)`` may receive ``a(1)(1)``.

How it is computed without serving rows one at a time
-----------------------------------------------------
Call ``x, x(1), x(2), ...`` the *chain* of ``x`` and its members *slots*
0, 1, 2, ... Two chains meet in one place only: slot k of ``x`` is the text
``x(k)``, which is also slot 0 of the chain ``x(k)``. So chains form a forest,
and the rows of one chain take slots in increasing order (each takes the
smallest slot free at its turn, and slots never free up again).

A slot of ``x`` is unavailable to its rows when

* it is stored (static), or it is slot 0 and the parent chain took it
  before ``x``'s first row (static for ``x``, decided one level up), or
* it is slot k whose child chain ``x(k)`` has rows: the child's first row, at
  turn ``t``, claims it unless the parent took it first. The parent's row
  that would reach slot k is ``j* = k - (unavailable slots below k)``; it
  comes first exactly when fewer than ``j*`` rows of ``x`` precede ``t``.

Claims are decided per chain in slot order; they are few (one per distinct
child code), so this small step runs per chain in Python. Everything that
touches rows is a running count over a range-sliced table, so a code shared
by a large share of all rows is spread over many tasks:

1. ``j``: each row's place among its chain's rows, and for each claim ``J``:
   the number of parent rows before the child's first row (one count serves both);
2. for each claim, the stored slots below it;
3. with all unavailable slots ``e_0 < e_1 < ...`` of a chain known, row ``j``
   receives slot ``j + #{i : e_i - i <= j}``, again a running count.

Chains are decided level by level (``a``, then ``a(1)``, then ``a(1)(1)``),
since a chain's slot 0 depends on its parent; levels are as deep as the
nesting of codes, not the data size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ranking import running_count
from tallyspark.session import cut_lineage

# A slot text: anything followed by a parenthesised whole number from 1 with no
# leading zero, as produced by numbering.
# Codes may hold line breaks, so "." matches them and the end is that of the text.
SLOT_PATTERN = r"(?s)^(.*)\(([1-9][0-9]*)\)\z"
TRAILING_SLOTS = r"((\([1-9][0-9]*\))*)\z"


def parent_of(code: Column) -> Column:
    return F.when(code.rlike(SLOT_PATTERN), F.regexp_extract(code, SLOT_PATTERN, 1))


def slot_of(code: Column) -> Column:
    return F.when(code.rlike(SLOT_PATTERN),
                  F.regexp_extract(code, SLOT_PATTERN, 2).try_cast("long"))


def depth_of(code: Column) -> Column:
    """How many numbered suffixes the code ends with: ``a(1)(2)`` has 2."""
    suffixes = F.regexp_extract(code, TRAILING_SLOTS, 1)
    return (F.length(suffixes) - F.length(F.regexp_replace(suffixes, r"\(", ""))).cast("int")


def slot_text(chain: Column, slot: Column) -> Column:
    return F.when(slot == 0, chain).otherwise(F.concat(chain, F.lit("("), slot.cast("string"), F.lit(")")))


def _decide_claims(pdf: pd.DataFrame) -> pd.DataFrame:
    """Decide one chain's claims in slot order.

    Columns in: chain, slot, below_static (unavailable static slots below),
    before (parent rows before the child's first row). A claim stands when the
    parent row that would reach the slot comes no earlier than the child.
    """
    pdf = pdf.sort_values("slot")
    granted = []
    standing = 0
    for slot, below, before in zip(pdf["slot"].tolist(), pdf["below_static"].tolist(),
                                   pdf["before"].tolist()):
        reach = slot - below - standing
        stands = reach >= before
        granted.append(stands)
        standing += int(stands)
    return pd.DataFrame({"chain": pdf["chain"].to_numpy(), "slot": pdf["slot"].to_numpy(),
                         "stands": granted})


def allocate_ids(stored_ids: DataFrame, rows: DataFrame, order: list[str]) -> DataFrame:
    """Allocate a free code to every row.

    ``stored_ids``: column ``id``, the codes already taken. ``rows``: a
    ``code`` column with the requested code and the ``order`` columns, which
    are unique and give the order of service. Returns the ``order`` columns
    with ``allocated_id``.
    """
    spark = rows.sparkSession
    order_cols = [F.col(c) for c in order]
    r = rows.select(*order, F.col("code").alias("chain"))
    chains = r.select("chain").distinct()
    taken = stored_ids.select(F.col("id").alias("code")).where(F.col("code").isNotNull()).distinct()

    # Stored slots of chains that have rows: the code itself, or a numbered child.
    stored_base = taken.join(chains, taken["code"] == chains["chain"], "left_semi").select(
        F.col("code").alias("chain"), F.lit(0).cast("long").alias("slot"))
    stored_child = (taken.select(parent_of(F.col("code")).alias("chain"), slot_of(F.col("code")).alias("slot"))
                    .where(F.col("slot").isNotNull())
                    .join(chains, "chain", "left_semi"))
    stored_slots = stored_base.unionByName(stored_child).distinct()

    # Claims: a child chain with rows, not stored, whose parent chain has rows.
    first_rows = r.groupBy("chain").agg(F.min(F.struct(*order)).alias("_first"))
    claims = (first_rows
              .join(taken.withColumnRenamed("code", "chain"), "chain", "left_anti")
              .select(parent_of(F.col("chain")).alias("parent"), slot_of(F.col("chain")).alias("slot"),
                      F.col("chain").alias("child"), "_first", depth_of(F.col("chain")).alias("depth"))
              .where(F.col("slot").isNotNull())
              .join(chains.withColumnRenamed("chain", "parent"), "parent", "left_semi")
              .withColumnRenamed("parent", "chain"))
    # Each running count below reads them in a job of its own, so work both out once.
    stored_slots, claims = cut_lineage(stored_slots), cut_lineage(claims)

    # One running count over the rows and the claim marks of each chain gives
    # both each row's place j among its chain's rows and, for each claim, J:
    # the parent rows served before the child's first row.
    marks = claims.select("chain", "slot", *[F.col("_first")[c].alias(c) for c in order],
                          F.lit(0).alias("_is_row"))
    parent_rows = r.select("chain", F.lit(None).cast("long").alias("slot"), *order, F.lit(1).alias("_is_row"))
    counted_rows = running_count(marks.unionByName(parent_rows), ["chain"], order_cols,
                                 F.col("_is_row") == 1, "_rows_before")
    before = (counted_rows.where(F.col("_is_row") == 0)
              .select("chain", "slot", F.col("_rows_before").alias("before")))
    # Stored slots below each claimed slot.
    claim_marks = claims.select("chain", "slot", F.lit(0).alias("_stored"))
    stored_marks = stored_slots.select("chain", "slot", F.lit(1).alias("_stored"))
    below = (running_count(claim_marks.unionByName(stored_marks), ["chain"], [F.col("slot")],
                           F.col("_stored") == 1, "below_stored")
             .where(F.col("_stored") == 0).select("chain", "slot", "below_stored"))
    # Claims are few (one per distinct child code); keep them, since every level reads them.
    claim_facts = cut_lineage(claims.join(before, ["chain", "slot"]).join(below, ["chain", "slot"])
                              .select("chain", "slot", "child", "depth", "before", "below_stored"))

    # Level by level: a chain's slot 0 is blocked when its parent's claim on it failed.
    blocked_bases = spark.createDataFrame([], "chain string")
    stood = []
    max_depth = claim_facts.agg(F.max("depth")).first()[0]
    stored_zero = stored_slots.where(F.col("slot") == 0).select("chain", F.lit(1).alias("_z"))
    for depth in range(1, (max_depth or 0) + 1):
        level = (claim_facts.where(F.col("depth") == depth)
                 .join(blocked_bases.withColumn("_blocked", F.lit(1)), "chain", "left")
                 .join(stored_zero, "chain", "left")
                 .select("chain", "slot", "child", "before",
                         (F.col("below_stored")
                          + F.when(F.col("_blocked").isNotNull() & F.col("_z").isNull(), 1).otherwise(0))
                         .alias("below_static")))
        decided = cut_lineage(level.select("chain", "slot", "below_static", "before")
                              .groupBy("chain").applyInPandas(_decide_claims,
                                                              "chain string, slot long, stands boolean")
                              .join(level.select("chain", "slot", "child"), ["chain", "slot"]))
        stood.append(decided.where(F.col("stands")).select("chain", "slot"))
        blocked_bases = blocked_bases.unionByName(
            decided.where(~F.col("stands")).select(F.col("child").alias("chain")))

    # All unavailable slots per chain: stored, blocked slot 0, claims that stood.
    unavailable = stored_slots.unionByName(blocked_bases.select("chain", F.lit(0).cast("long").alias("slot")))
    for part in stood:
        unavailable = unavailable.unionByName(part)
    unavailable = unavailable.distinct()
    ranked_unavailable = running_count(unavailable, ["chain"], [F.col("slot")], F.lit(True), "_i")
    gaps = ranked_unavailable.select("chain", (F.col("slot") - F.col("_i")).alias("_pos"),
                                     F.lit(1).alias("_gap"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                                              for c in order])

    # A row's slot is its place j in its chain plus the gaps at or before j.
    row_events = (counted_rows.where(F.col("_is_row") == 1)
                  .select("chain", F.col("_rows_before").alias("_pos"), F.lit(0).alias("_gap"), *order))
    counted = running_count(gaps.unionByName(row_events), ["chain"],
                            [F.col("_pos"), F.col("_gap").desc()], F.col("_gap") == 1, "_skips")
    return (counted.where(F.col("_gap") == 0)
            .select(*order, slot_text(F.col("chain"), F.col("_pos") + F.col("_skips")).alias("allocated_id")))
