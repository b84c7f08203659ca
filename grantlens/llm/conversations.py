"""Repair of chat logs whose turns are out of pattern: the cheapest edits that make roles alternate.

A good conversation is an optional system turn followed by pairs of a user and an assistant turn, or
nothing. Each row counts for its first fault: blank, duplicate (same role and text as an earlier one) or
truncated (its last visible character ends no sentence). Keeping a row is free (K), giving it another role
costs 3 (R), deleting it 4 (D), inserting an empty turn 3 (I). Blank and duplicate rows must go; a
truncated row that stays costs 3 more.

Spark finds the faults and puts the rows in order; Python sees one letter a row and aligns these.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: What a row is aligned by: its role's initial, in capitals if truncated; "-" if it must go.
MUST_GO = "-"
FAR = 1 << 29


def incumbent(rows: str) -> int:
    """Cost above the least possible of one valid repair: fill every gap in the pattern with an empty turn."""
    cost, turn = 0, "u"
    stay = [row.lower() for row in rows if row != MUST_GO]
    for role in stay[1:] if stay[:1] == ["s"] else stay:
        if role not in "ua":
            cost += RENAME
        elif role != turn:
            cost += INSERT
            continue
        turn = "a" if turn == "u" else "u"
    return cost + (INSERT if turn == "a" else 0) + (2 * INSERT if stay == ["s"] else 0)


def cells(row: np.ndarray, low: int, start: int, stop: int) -> np.ndarray:
    """Costs at lengths ``start`` to ``stop - 1`` of a table row that begins at length ``low``."""
    out = np.full(stop - start, FAR, np.int32)
    first, last = max(start, low), min(stop, low + len(row))
    if first < last:
        out[first - start:last - start] = row[first - low:last - low]
    return out


@lru_cache(maxsize=1 << 12)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair of rows given as letters; of equally cheap ones the least edits.

    Rows are aligned to the pattern of every length. Patterns of equal ending share their tables:
    ``pairs[i]`` has by k the cost of turning the rows from i on into the last k turns of "...uaua", and
    ``led[i]`` that of turning them into a system turn and k more. Costs are counted above what every
    repair pays. Lengths that differ from the number of rows by more than a known repair's cost
    allows are left out. Each cheapest length is traced, taking the least edit that stays cheapest.
    Time and memory grow with the rows times the cost of that known repair.
    """
    n, spare = len(rows), incumbent(rows)
    drop = [0 if row == MUST_GO else DELETE - CUT_OFF if row.isupper() else DELETE for row in rows]
    staying = cut_off = 0
    lows, pairs, led = [0] * (n + 1), [None] * (n + 1), [None] * (n + 1)
    for i in range(n, -1, -1):
        if i < n and rows[i] != MUST_GO:
            staying += 1
            cut_off += rows[i].isupper()
        cheap = min(cut_off, spare // (DELETE - CUT_OFF))
        surplus = cheap + (spare - cheap * (DELETE - CUT_OFF)) // DELETE
        # One length less than that, as a system turn isn't counted.
        low, stop = max(0, staying - surplus - 1), staying + spare // INSERT + 1
        lengths = np.arange(low, stop, dtype=np.int32)
        if i == n:
            best, first = np.where(lengths == 0, 0, FAR).astype(np.int32), np.full(len(lengths), FAR, np.int32)
        else:
            best = cells(pairs[i + 1], lows[i + 1], low, stop) + drop[i]
            first = cells(led[i + 1], lows[i + 1], low, stop) + drop[i]
            if rows[i] != MUST_GO:
                fit = np.where(lengths % 2 == (rows[i] in "aA"), 0, RENAME) if rows[i] in "uUaA" else RENAME
                best = np.minimum(best, cells(pairs[i + 1], lows[i + 1], low - 1, stop - 1) + fit)
            if rows[i] in "sS":
                first = np.minimum(first, cells(pairs[i + 1], lows[i + 1], low, stop))
        inserted = INSERT * lengths
        pairs[i] = np.minimum(np.minimum.accumulate(best - inserted) + inserted, FAR).astype(np.int32)
        led[i], lows[i] = np.minimum(first, FAR).astype(np.int32), low

    def at(table: list, i: int, k: int) -> int:
        k -= lows[i]
        return int(table[i][k]) if 0 <= k < len(table[i]) else FAR

    def trace(system: bool, k: int) -> str:
        edits, i = [], 0
        while i < n or k or system:
            table = led if system else pairs
            cost = at(table, i, k)
            if i < n and at(table, i + 1, k) + drop[i] == cost:
                edits.append("D")
            elif not system and k and at(pairs, i, k - 1) + INSERT == cost:
                edits.append("I")
                k -= 1
                continue
            elif system:
                edits.append("K")
                system = False
            else:
                edits.append("K" if rows[i].lower() == ("a" if k % 2 else "u") else "R")
                k -= 1
            i += 1
        return "".join(edits)

    ends = [(at(table, 0, k), table is led, k) for table in (pairs, led)
            for k in range(lows[0], lows[0] + len(pairs[0])) if k % 2 == 0 and (k or table is pairs)]
    best = min(ends)[0]
    least = sum(DELETE if row == MUST_GO else CUT_OFF if row.isupper() else 0 for row in rows)
    return best + least, min(trace(system, k) for cost, system, k in ends if cost == best)


@F.pandas_udf(StructType([StructField("cost", LongType()), StructField("audit", StringType())]))
def _edits(rows: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(row) for row in rows], columns=["cost", "audit"])


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, copy, fault): ``copy`` numbers rows of equal role and text from 1."""
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    # One shuffle serves both the copies and the conversations.
    return (turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
            .withColumn("fault", F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~last.isin(".", "!", "?"), "truncated")))


def repaired_turns(rows: Column, audit: Column) -> Column:
    """The turns that ``audit`` leaves of an array of rows (role, text), with their new roles."""
    length = F.length(F.replace(audit, F.lit("D"), F.lit("")))
    start = F.struct(F.lit(0).alias("row"), F.array().cast("array<struct<role:string,text:string>>").alias("turns"))

    def apply(done, edit):
        row = F.get(rows, done["row"])
        # Pairs end the conversation, so an odd number of turns to come starts with an assistant.
        role = F.when((length - F.size(done["turns"])) % 2 == 0, "user").otherwise("assistant")
        turn = F.struct(F.when(edit == "K", row["role"]).otherwise(role).alias("role"),
                        F.when(edit == "I", "").otherwise(row["text"]).alias("text"))
        return F.struct((done["row"] + F.when(edit == "I", 0).otherwise(1)).alias("row"),
                        F.when(edit == "D", done["turns"]).otherwise(F.array_append(done["turns"], turn)).alias("turns"))

    return F.aggregate(F.filter(F.split(audit, ""), lambda edit: edit != ""), start, apply)["turns"]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, edits and repaired turns.

    Rows stand by turn, nulls first, and within a turn by role and text. A null role or text reads as
    one space, so a null text is blank. ``gaps`` counts missing turn numbers and ``illegal`` neighbours
    whose roles don't follow each other. ``repaired`` holds (role, text) of the turns that result.
    """
    rows = with_faults(turns).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "fault"))).alias("rows"))
    initial = lambda row: F.left(row["role"], F.lit(1))
    letter = lambda row: F.when(initial(row).isin("s", "u", "a"), initial(row)).otherwise("x")
    letters = F.transform("rows", lambda row: F.when(row["fault"].isin("blank", "duplicate"), MUST_GO)
                          .when(row["fault"] == "truncated", F.upper(letter(row))).otherwise(letter(row)))
    faults = lambda kind: F.size(F.filter("rows", lambda row: row["fault"] == kind)).cast("long").alias(kind)
    numbers = F.array_distinct(F.filter(F.col("rows.turn"), lambda turn: turn.isNotNull()))
    illegal = F.size(F.filter(F.sequence(F.lit(1), F.size("rows")), lambda i: (i < F.size("rows")) & ~F.concat(
        initial(F.get("rows", i - 1)), initial(F.get("rows", i))).isin("su", "ua", "au")))
    found = rows.withColumn("edits", _edits(F.array_join(letters, "")))
    return found.select(
        "conv_id", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).alias("gaps"),
        faults("blank"), faults("duplicate"), faults("truncated"), illegal.cast("long").alias("illegal"),
        "edits.cost", "edits.audit", repaired_turns(F.col("rows"), F.col("edits.audit")).alias("repaired"))
