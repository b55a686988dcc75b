"""Repairing the structure of conversations with the cheapest edits.

A conversation should be an optional system turn and then pairs of user and
assistant turns. Turns can be kept, deleted, given another role, or added with
an empty text. Blank and repeated turns must go; keeping a truncated one costs.

What a turn does depends only on its symbol (first letter of the role, and
fault), so equal neighbours collapse to a run. A symbol's cheapest ways between
the states of the pattern form a small min-plus matrix, and a run of n turns is
that matrix to the power n, put together from cached binary powers. The costs
found from the end backwards then decide each edit from the front.

Conversations have no size limit. All turns are sorted over the whole cluster
and cut into fragments of at most 2 ^ ``FRAGMENT_BITS`` different turns. Where
fragments share a conversation, only their matrices and states meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from scanflow.llm.storage import WorkTables
from scanflow.session import ship_package

FRAGMENT_BITS = 14
# Edits are remembered for conversations of at most so many runs.
MEMO_RUNS = 32
SPACE = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 60
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
# The state after an added or relabelled turn, and the role that such a turn gets in a state.
FORWARD = (2, 2, 3, 2)
ROLES = ("user", "user", "assistant", "user")
# The state after keeping a turn with this first letter.
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
FINAL = (0, NEVER, NEVER, 0)
WALKED = "audit string, cost long, illegal long, left array<long>, roles array<string>"


def times(a: tuple, b: tuple) -> tuple:
    """The min-plus product of two matrices."""
    return tuple(tuple(min(NEVER, *[row[k] + b[k][j] for k in STATES]) for j in range(len(b[0]))) for row in a)


def ahead(costs: tuple) -> tuple:
    """The cost to the end from each state, if turns may first be added."""
    for _ in STATES:
        costs = tuple(min(costs[s], INSERT + costs[FORWARD[s]]) for s in STATES)
    return costs


def edits(state: int, symbol: str) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn in a state: ``letter, cost, next state``, least letter first."""
    letter, fault = symbol
    yield "D", DELETE, state
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if (state, letter) in KEPT:
            yield "K", extra, KEPT[state, letter]
        yield "R", RELABEL + extra, FORWARD[state]


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> tuple:
    """The matrix of 2 ^ ``exponent`` turns with this symbol."""
    if exponent:
        return times(power(symbol, exponent - 1), power(symbol, exponent - 1))
    columns = []
    for end in STATES:
        costs = [min((cost for _, cost, after in edits(s, symbol) if after == end), default=NEVER)
                 for s in STATES]
        columns.append(ahead(tuple(costs)))
    return tuple(zip(*columns))


def before_run(symbol: str, count: int, costs: tuple) -> tuple:
    """The cost to the end from each state before a run, by the costs after it."""
    column = tuple((c,) for c in costs)
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            column = times(power(symbol, exponent), column)
    return tuple(c for c, in column)


def runs_of(symbols: str, copies) -> list[tuple[str, int]]:
    """Symbols (two letters each) with their copies as runs; copies after the first are duplicates."""
    runs: list[tuple[str, int]] = []
    for i, count in enumerate(copies):
        symbol = symbols[2 * i:2 * i + 2]
        later = symbol if symbol[1] == "b" else symbol[0] + "d"
        for part, n in ((symbol, 1), (later, count - 1)):
            if n and runs and runs[-1][0] == part:
                runs[-1] = part, runs[-1][1] + n
            elif n:
                runs.append((part, n))
    return runs


@lru_cache(maxsize=100_000)
def cheapest(runs: tuple, state: int, after: tuple, last: bool) -> tuple[str, int, int]:
    """The least of the cheapest edits as ``letters, cost, final state``.

    ``after`` is the cost to the end behind these runs; at the ``last`` ones of
    a conversation, missing turns are added.
    """
    costs = [after]
    for symbol, count in reversed(runs):
        costs.append(before_run(symbol, count, costs[-1]))
    letters, spent = [], 0
    for (symbol, count), behind in zip(runs, costs[-2::-1]):
        if symbol[1] in "bd":
            letters.append("D" * count)
            spent += DELETE * count
            continue
        for left in range(count, 0, -1):
            here, then = before_run(symbol, left, behind), before_run(symbol, left - 1, behind)
            while True:
                choices = [(letter, cost, to) for letter, cost, to in edits(state, symbol)
                           if cost + then[to] == here[state]]
                if INSERT + here[FORWARD[state]] == here[state]:
                    choices.append(("I", INSERT, FORWARD[state]))
                letter, cost, state = min(choices)
                letters.append(letter)
                spent += cost
                if letter != "I":
                    break
    while last and FINAL[state]:
        letters.append("I")
        spent += INSERT
        state = FORWARD[state]
    return "".join(letters), spent, state


def repaired(letters: str, rows, copies, state: int, symbols: str) -> Iterator[tuple[int, str]]:
    """The turns that ``letters`` leave as ``row, role``: -1 if added, and no role if unchanged."""
    place = used = 0
    for letter in letters:
        if letter in "IR":
            yield (-1 if letter == "I" else rows[place]), ROLES[state]
            state = FORWARD[state]
        elif letter == "K":
            yield rows[place], ""
            state = KEPT[state, symbols[2 * place]]
        if letter != "I":
            used += 1
            if used == copies[place]:
                place, used = place + 1, 0


def irregular(symbols: str, copies: list[int], letter: str) -> int:
    """Neighbours whose roles may not follow each other; ``letter`` is the role before, if any."""
    roles = letter + symbols[::2]
    return sum(copies) - len(copies) + sum(pair not in (("s", "u"), ("u", "a"), ("a", "u"))
                                           for pair in zip(roles, roles[1:]))


def way(symbols: str, copies, state: int, after, last: bool) -> tuple[str, int, int]:
    """``cheapest`` for the turns of a fragment."""
    runs = tuple(runs_of(symbols, copies))
    # Short conversations are often alike.
    find = cheapest if len(runs) <= MEMO_RUNS else cheapest.__wrapped__
    return find(runs, int(state), tuple(map(int, after)), bool(last))


def crossing(symbols: pd.Series, copies: pd.Series) -> pd.Series:
    """The matrix of a fragment's turns, row by row."""
    found = []
    for text, counts in zip(symbols, copies):
        columns = [tuple(0 if i == j else NEVER for i in STATES) for j in STATES]
        for symbol, count in reversed(runs_of(text, counts.tolist())):
            columns = [before_run(symbol, count, column) for column in columns]
        found.append([cost for row in zip(*columns) for cost in row])
    return pd.Series(found)


def arrivals(symbols: pd.Series, copies: pd.Series, after: pd.Series) -> pd.Series:
    """The state after a fragment's cheapest edits, for each state before it."""
    return pd.Series([[way(text, counts.tolist(), s, costs, False)[2] for s in STATES]
                      for text, counts, costs in zip(symbols, copies, after)])


def walk(symbols: pd.Series, copies: pd.Series, rows: pd.Series, state: pd.Series, after: pd.Series,
         letter: pd.Series, last: pd.Series) -> pd.DataFrame:
    """The cheapest edits of fragments, and the turns they leave (see ``repaired``)."""
    found = []
    for text, counts, places, start, costs, before, ends in zip(
            symbols, copies, rows, state, after, letter, last):
        counts = counts.tolist()
        letters, cost, _ = way(text, counts, start, costs, ends)
        turns = list(repaired(letters, places.tolist(), counts, int(start), text))
        found.append((letters, cost, irregular(text, counts, before),
                      [row for row, _ in turns], [role for _, role in turns]))
    return pd.DataFrame(found, columns=["audit", "cost", "illegal", "left", "roles"])


def backwards(parts: pd.DataFrame) -> pd.DataFrame:
    """The cost to the end behind each fragment of one conversation."""
    parts, costs, after = parts.sort_values("fragment"), ahead(FINAL), []
    for matrix in reversed(parts["matrix"].tolist()):
        after.append(list(costs))
        costs = tuple(min(int(matrix[4 * s + k]) + costs[k] for k in STATES) for s in STATES)
    return parts.assign(after=after[::-1])[["whole", "fragment", "after"]]


def forwards(parts: pd.DataFrame) -> pd.DataFrame:
    """The state before each fragment of one conversation, and the first letter of the role before it."""
    parts, states, letters = parts.sort_values("fragment"), [0], [""]
    for to, end in zip(parts["arrivals"], parts["end"]):
        states.append(int(to[states[-1]]))
        letters.append(end)
    return parts.assign(state=states[:-1], letter=letters[:-1],
                        last=[False] * (len(parts) - 1) + [True])[
        ["whole", "fragment", "after", "state", "letter", "last"]]


class ConversationRepair:
    """Faults, cheapest edits and repaired turns of the conversations in ``rows``.

    ``rows`` has ``conv_id, turn, role, text``; further columns are ignored. Turns
    are taken by ``turn``, nulls first, and equal ones by role and text. A null
    role or text counts as empty, and null ids are one conversation. A turn's
    first fault counts: blank, duplicate (role and text occurred before in the
    conversation) or truncated (does not end in ``.``, ``!`` or ``?``). Of equally
    cheap edits, those whose letters sort first are taken. No rows, no conversations.
    """

    def __init__(self, rows: DataFrame):
        ship_package(rows.sparkSession)
        self.work = WorkTables(rows.sparkSession, "conversation-repair")
        self.rows = self.work.store(rows.select(
            "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
            F.monotonically_increasing_id().alias("row")), "rows")
        self.turns_seen = self.work.store(self._faults(), "turns")
        self.fragments = self.work.store(self._fragments(), "fragments")
        self.edited = self.work.store(self._edited(), "edited")

    def _faults(self) -> DataFrame:
        """Each different turn once, with its ``symbol``, its ``copies`` and one of its rows."""
        end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
        turns = (self.rows.select("conv_id", "turn", "role", "row", F.left("text", F.lit(64)).alias("head"),
                                  F.sha2("text", 256).alias("digest"), end.alias("end"))
                 .groupBy("conv_id", "turn", "role", "digest")
                 .agg(F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"),
                      F.first("head").alias("head"), F.first("end").alias("end")))
        turns = self.work.store(turns.withColumn(
            "at", F.struct(F.col("turn").isNotNull().alias("known"), "turn")), "different-turns")
        again = (turns.groupBy("conv_id", "role", "digest")
                 .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                 .select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"),
                         F.col("digest").alias("_digest"), "first"))
        letter = F.left("role", F.lit(1))
        fault = (F.when(F.col("end") == "", "b").when(F.col("at") > F.col("first"), "d")
                 .when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-"))
        return (turns.join(again, F.col("conv_id").eqNullSafe(F.col("_conv"))
                           & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest")), "left")
                .select("conv_id", "turn", "role", "head", "digest", "copies", "row", F.concat(
                    F.when(letter.isin("s", "u", "a"), letter).otherwise("x"), fault).alias("symbol")))

    def _fragments(self) -> DataFrame:
        """``conv_id, fragment, whole, symbols, copies, rows``: stretches of turns in order.

        ``whole`` is the first fragment of a conversation that has several. Only
        one conversation goes on after a fragment, so this names it.
        """
        order = ["conv_id", "turn", "role", "head", "digest"]
        placed = (self.turns_seen.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("conv_id", F.monotonically_increasing_id().alias("place"), "symbol", "copies", "row"))
        parts = F.sort_array(F.collect_list(F.struct("place", "symbol", "copies", "row")))
        fragments = self.work.store(
            placed.groupBy("conv_id", F.shiftright("place", FRAGMENT_BITS).alias("fragment"))
            .agg(parts.alias("parts"))
            .select("conv_id", "fragment", F.array_join("parts.symbol", "").alias("symbols"),
                    F.col("parts.copies").alias("copies"), F.col("parts.row").alias("rows")), "sorted")
        several = (fragments.groupBy("conv_id").agg(F.min("fragment").alias("whole"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select(F.col("conv_id").alias("_conv"), "whole"))
        return fragments.join(several, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")

    def _entries(self) -> DataFrame:
        """How conversations of several fragments enter each: ``state, after, letter, last``."""
        shared = self.fragments.where("whole is not null").select("whole", "fragment", "symbols", "copies")
        after = self.work.store(
            shared.select("whole", "fragment", F.pandas_udf(crossing, "array<long>")("symbols", "copies").alias("matrix"))
            .groupBy("whole").applyInPandas(backwards, "whole long, fragment long, after array<long>"), "after")
        arriving = shared.join(after, ["whole", "fragment"]).select(
            "whole", "fragment", "after",
            F.pandas_udf(arrivals, "array<int>")("symbols", "copies", "after").alias("arrivals"),
            F.left(F.right("symbols", F.lit(2)), F.lit(1)).alias("end"))
        return arriving.groupBy("whole").applyInPandas(
            forwards, "whole long, fragment long, after array<long>, state int, letter string, last boolean")

    def _edited(self) -> DataFrame:
        """Each fragment's ``edits``: letters, cost, irregular neighbours, and the turns that are left."""
        entries = self.work.store(self._entries(), "entries")
        return self.fragments.join(entries, ["whole", "fragment"], "left").select(
            "conv_id", "fragment", F.pandas_udf(walk, WALKED)(
                "symbols", "copies", "rows", F.coalesce("state", F.lit(0)),
                F.coalesce("after", F.array(*[F.lit(c).cast("long") for c in ahead(FINAL)])),
                F.coalesce("letter", F.lit("")), F.coalesce("last", F.lit(True))).alias("edits"))

    def report(self) -> DataFrame:
        """A row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

        ``gaps`` counts turn numbers that are missing between the first and the
        last, ``illegal`` neighbours whose roles may not follow each other.
        ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert.
        """
        fault, copies = F.right("symbol", F.lit(1)), F.col("copies")
        total = lambda value: F.sum(value).cast("long")
        turns = (self.turns_seen.groupBy("conv_id", "turn").agg(
            total(F.when(fault == "b", copies).otherwise(0)).alias("blank"),
            total(F.when(fault == "d", copies).when(fault == "b", 0).otherwise(copies - 1)).alias("duplicate"),
            F.count_if(fault == "t").alias("truncated"))
            .groupBy("conv_id").agg(
                F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
                *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]))
        ways = (self.edited.groupBy(F.col("conv_id").alias("_conv")).agg(
            F.sum("edits.illegal").alias("illegal"), F.sum("edits.cost").alias("cost"),
            F.array_join(F.sort_array(F.collect_list(F.struct("fragment", "edits.audit")))["audit"], "")
            .alias("audit")))
        return turns.join(ways, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

    def turns(self) -> DataFrame:
        """The repaired turns: ``conv_id, fragment, step, turn, role, text``.

        ``fragment`` and ``step`` give their order. Added turns have no ``turn``
        number and an empty text.
        """
        left = self.edited.select("conv_id", "fragment", F.posexplode(
            F.arrays_zip("edits.left", "edits.roles")).alias("step", "edit"))
        return left.select("conv_id", "fragment", "step", F.col("edit.left").alias("row"),
                           F.nullif("edit.roles", F.lit("")).alias("new_role")).join(
            self.rows.select("row", "turn", "role", "text"), "row", "left").select(
            "conv_id", "fragment", "step", "turn", F.coalesce("new_role", "role").alias("role"),
            F.coalesce("text", F.lit("")).alias("text"))
