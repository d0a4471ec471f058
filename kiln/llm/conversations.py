"""Repair of conversations: the cheapest edits that leave an optional system turn and then user and assistant in turn.

Each row of a conversation can be kept, given another role or deleted, and empty turns can be inserted. These edits are
the arcs of a lattice whose nodes are (rows done, role of the last turn). The shortest way through it is found by auction:
every node has a price, a lower bound of what is left to pay; a path grows along the arc that looks cheapest, and where
every arc costs more than the node's price says, the price rises and the path steps back. Once the path arrives, its
prices are exact. Arcs whose cost equals the difference of the prices at their ends are tight: all cheapest ways, and only
those, consist of tight arcs, so that the alphabetically least list of edits is read off them arc by arc.

Only roles and faults decide the edits. A conversation takes part in the search as one letter pair a row, and equal
conversations are solved once a task; texts stay in Spark.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
TURNS = {"u": "user", "a": "assistant"}
# Which role may follow a role; a conversation starts after "" and may end there or after an assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}

Node = tuple[int, str]


def arcs(roles: str, faults: str, node: Node) -> list[tuple[str, int, Node]]:
    """The edits possible at a node: letter, cost, and the node they lead to, in alphabetical order."""
    k, last = node
    turn = FOLLOWS[last][-1]
    out = [(INSERT, INSERT_COST, (k, turn))]
    if k < len(roles):
        out.insert(0, (DELETE, DELETE_COST, (k + 1, last)))
        if faults[k] not in (BLANK, DUPLICATE):
            cost = TRUNCATED_COST if faults[k] == TRUNCATED else 0
            if roles[k] in FOLLOWS[last]:
                out.append((KEEP, cost, (k + 1, roles[k])))
            out.append((REROLE, REROLE_COST + cost, (k + 1, turn)))
    return out


def prices(roles: str, faults: str) -> dict[Node, int]:
    """For every node of the lattice, the cost of the cheapest way from it to the end.

    Auctions start at the last nodes, so that each path soon meets a node whose price is already exact, and a node's first
    price is close to its last.
    """
    price: dict[Node, int] = {}
    exact = {(len(roles), ""), (len(roles), "a")}
    for k in range(len(roles), -1, -1):
        # no way from here costs less than the cheapest from one row on
        least = min(price[k + 1, last] for last in FOLLOWS) if k < len(roles) else 0
        price |= {(k, last): least for last in FOLLOWS}
        for last in FOLLOWS:
            path = [(k, last)]
            while path[-1] not in exact:
                cost, node = min((cost + price[to], to) for _, cost, to in arcs(roles, faults, path[-1]))
                if cost > price[path[-1]]:
                    price[path[-1]] = cost
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(node)
            exact.update(path)
    return price


@lru_cache(1 << 16)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str, tuple[tuple[int | None, str | None], ...]]:
    """Cost and letters of the cheapest edits, the alphabetically least of equals, and the turns they leave.

    ``roles`` has the first letter of each row's role, ``faults`` its fault. A turn is the row it comes from, if any, and
    its new role, if it has one.
    """
    price, node = prices(roles, faults), (0, "")
    total, letters, turns = price[node], "", []
    while node[0] < len(roles) or price[node]:
        letter, to = next((a, to) for a, cost, to in arcs(roles, faults, node) if cost + price[to] == price[node])
        if letter != DELETE:
            turns.append((None if letter == INSERT else node[0], None if letter == KEEP else TURNS[to[1]]))
        letters, node = letters + letter, to
    return total, letters, tuple(turns)


_TURN = StructType([StructField("row", IntegerType()), StructField("role", StringType())])
_EDITS = StructType([StructField("cost", LongType()), StructField("audit", StringType()), StructField("illegal", LongType()), StructField("turns", ArrayType(_TURN))])


@F.arrow_udf(_EDITS)
def _edits(roles: pa.Array, faults: pa.Array) -> pa.Array:
    rows = []
    for r, f in zip(roles.to_pylist(), faults.to_pylist()):
        cost, audit, turns = cheapest_edits(r, f)
        illegal = sum(b not in FOLLOWS[a] if a in FOLLOWS else True for a, b in zip(r, r[1:]))
        rows.append({"cost": cost, "audit": audit, "illegal": illegal, "turns": [{"row": k, "role": role} for k, role in turns]})
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("turns", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())])))]))


def repair(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (conv_id, turn, role, text): its faults, edits and repaired turns.

    Rows are taken by turn, those without one first; rows of one turn by role, then text. A null role or text counts as
    one space. The first fault of a row counts: blank, duplicate (role and text seen earlier in the conversation), or
    truncated (it does not end in . ! or ?). Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost, audit (one letter an edit) and turns (role, text).
    A null conv_id is a conversation of its own. A conversation is one value, so its text must fit into one row.
    """
    clean = rows.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # one shuffle serves the search for duplicates and the grouping
    dealt = clean.repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND)
    )
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    marked = dealt.withColumn("copy", copy).select("conv_id", F.struct("turn", "role", "text", "copy", fault.alias("fault"), initial.alias("initial")).alias("row"))
    whole = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"), F.min("row.turn").alias("low"), F.max("row.turn").alias("high"))
    joined = lambda field: F.array_join(F.col("rows")[field], "")
    solved = whole.withColumn("faults", joined("fault")).withColumn("edits", _edits(joined("initial"), joined("fault")))
    numbers = F.size(F.array_distinct(F.filter(F.col("rows")["turn"], lambda t: t.isNotNull())))
    number = lambda mark: F.length("faults") - F.length(F.replace("faults", F.lit(mark), F.lit("")))
    source = lambda t, field: F.get("rows", t["row"])[field]
    return solved.select(
        "conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - numbers, F.lit(0)).cast("long").alias("gaps"),
        *[number(m).cast("long").alias(n) for n, m in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        "edits.illegal", "edits.cost", "edits.audit",
        F.transform("edits.turns", lambda t: F.struct(
            F.coalesce(t["role"], source(t, "role")).alias("role"), F.coalesce(source(t, "text"), F.lit("")).alias("text")
        )).alias("turns"),
    )
