"""Repairs conversations with the cheapest edits, found by an auction for shortest paths.

A conversation's turns and what may come next form a lattice: a node says how many
turns are dealt with and which role came last, an arc is one edit with a whole cost.
Every node has a price, a lower bound of the cost that is left. A path grows from a
node along the arc of least cost plus price; where that sum exceeds the node's own
price, the price rises to it and the path shrinks by a node. When the path meets nodes
whose prices are known to be exact, its own are exact as well. Cheapest repairs
follow the arcs whose costs equal the fall in price; of these, the first in the order of the
edits' initials is traced.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
#: What an edit costs; a truncated turn that stays costs TRUNCATED more.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: The role before (none, system, user, assistant) and, by the next role's initial, the role after.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Turns between two layers of exact prices, which keeps the work in proportion to a conversation's length.
STRIDE = 16


class Lattice:
    """Repairs of turns given as one letter each: a role's initial (x for others), upper case if truncated, or d if it has to go."""

    def __init__(self, turns: str):
        self.turns = turns
        end = 4 * len(turns)
        self.price = [0] * (end + 4)
        self.exact = {end, end + 3}

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(initial, cost, node after), in the order of the initials."""
        place, last = divmod(node, 4)
        need = max(NEXT[last])
        insert = ("I", INSERT, 4 * place + NEXT[last][need])
        if place == len(self.turns):
            return [insert]
        turn, after = self.turns[place], 4 * place + 4
        found = [("D", DELETE, after + last), insert]
        if turn != "d":
            stay = TRUNCATED if turn.isupper() else 0
            if turn.lower() in NEXT[last]:
                found.append(("K", stay, after + NEXT[last][turn.lower()]))
            found.append(("R", stay + REROLE, after + NEXT[last][need]))
        return found

    def settle(self, start: int) -> None:
        """Make the start's price exact."""
        path, price = [start], self.price
        while path[-1] not in self.exact:
            node = path[-1]
            least, nearest = min((cost + price[after], after) for _, cost, after in self.arcs(node))
            if least == price[node]:
                path.append(nearest)
                continue
            price[node] = least
            if len(path) > 1:
                path.pop()
        self.exact.update(path)

    def repair(self) -> tuple[int, str, list[int | None], list[str | None]]:
        """Cost and initials of the edits, and for each turn of the result its source (none: inserted) and new role (none: as before)."""
        n = len(self.turns)
        for layer in range(n, -1, -1):
            if layer % STRIDE == 0 or layer == n:
                for node in range(4 * layer, 4 * layer + 4):
                    self.settle(node)
                floor = min(self.price[4 * layer:4 * layer + 4])
                before = max(0, (layer - 1) // STRIDE * STRIDE)
                self.price[4 * before:4 * layer] = [floor] * (4 * (layer - before))
        node, audit, sources, roles = 0, [], [], []
        while node not in (4 * n, 4 * n + 3):
            for initial, cost, after in self.arcs(node):
                if cost + self.price[after] == self.price[node]:
                    self.settle(after)
                    if cost + self.price[after] == self.price[node]:
                        break
            audit.append(initial)
            if initial != "D":
                sources.append(None if initial == "I" else node // 4)
                roles.append(None if initial == "K" else "user" if after % 4 == 2 else "assistant")
            node = after
        return self.price[0], "".join(audit), sources, roles


@lru_cache(maxsize=1024)
def cheapest_repair(turns: str) -> tuple[int, str, list[int | None], list[str | None]]:
    return Lattice(turns).repair()


def _repairs(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_repair(t) for t in turns], columns=["cost", "audit", "sources", "roles"])


def _count(of: str, value: str) -> Column:
    return F.count_if(F.col(of) == value).alias(value)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Gives conv_id, gaps (turn numbers missing between the first and the last one), blank,
    duplicate and truncated (turns by their first fault), illegal (neighbours whose roles
    can't follow each other), cost, audit (the initials of the edits Delete, Insert, Keep and
    Rerole) and repaired, an array of (role, text) in which a system turn may come first and
    user and assistant alternate from user to assistant. Roles go by their initials.

    Turns go in the order of ``turn``, nulls first; ties go by role and text. A null role or
    text is one space. Repeated rows are duplicates. gaps is null if it exceeds a long.
    A conversation must fit in memory, as its repair is one row.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("seen") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    rows = rows.withColumn("seen", seen).withColumn("fault", fault)
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).when(F.col("fault").isNotNull(), "d").otherwise(letter)
    whole = rows.groupBy("conv_id").agg(
        _count("fault", "blank"), _count("fault", "duplicate"), _count("fault", "truncated"),
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", "seen",
                                             initial.alias("initial"), letter.alias("letter")))).alias("turns"))
    field = lambda name: F.transform("turns", lambda t: t[name])
    numbers = F.array_compact(field("turn"))
    span = F.try_subtract(F.array_max(numbers), F.array_min(numbers))
    initials = field("initial")
    pairs = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns") - 1), lambda a, b: F.concat(a, b))
    repairs = F.pandas_udf(_repairs, "cost long, audit string, sources array<int>, roles array<string>")
    whole = whole.withColumn("repair", repairs(F.array_join(field("letter"), "")))
    repaired = F.zip_with("repair.sources", "repair.roles", lambda at, role: F.struct(
        F.coalesce(role, F.get("turns", at).role).alias("role"), F.coalesce(F.get("turns", at).text, F.lit("")).alias("text")))
    return whole.select(
        "conv_id", F.when(F.size(numbers) == 0, 0).otherwise(F.try_add(span, 1 - F.size(F.array_distinct(numbers)))).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "repair.cost", "repair.audit", repaired.alias("repaired"))
