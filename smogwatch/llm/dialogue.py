"""Repair of broken conversations by their cheapest edits.

A sound conversation is empty, or turns of user and assistant in pairs, after a system turn if it
has one. Keeping, relabelling and deleting turns and inserting empty ones cost whole numbers, so
the ways to repair a conversation form a lattice: a node is a number of turns read and the role
written last, and an arc is an edit.

The cheapest path is found by an auction. Every node has a price, which never exceeds the cost of
an arc plus the price of the node it leads to. A path grows from the node that is asked about: its
last node extends to the neighbour that attains this limit, or else has its price raised to the
limit and leaves the path. When the path meets a node whose price is known to be the true cost to
the end, so are the prices along it. Arcs whose limit is attained between such nodes are those of
cheapest paths; following the first of them in order of their letters gives the least script.

Conversations may be of any length. Marks of turns, a byte each, are priced in blocks from the
last to the first, and texts are read once, in order, after their script is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\x0b\x0c\r"
KEEP_TRUNCATED, RELABEL, DELETE, INSERT = 3, 3, 4, 3
#: The role written last: none, system, user, assistant. An inserted or relabelled turn has to be
#: the assistant's after the user's and the user's otherwise.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"
NEXT = (USER, USER, ASSISTANT, USER)
#: Edits that end a conversation soundly after each role.
ENDINGS = ("", "II", "I", "")
LEGAL = {(1, 2), (2, 3), (3, 2)}
#: A turn's mark is 4 * fault + role; the role is 0 if it's none of the three.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
BLOCK_TURNS = 64
TURN_ORDER = ["turn", "role", "digest"]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def arcs_of(mark: int, role: int) -> list[tuple[str, int, int, int]]:
    """Edits before or at a turn, by letter: (letter, cost, turns read, role written last)."""
    fault, own = divmod(mark, 4)
    arcs = [("D", DELETE, 1, role), ("I", INSERT, 0, NEXT[role])]
    if fault < BLANK:
        more = KEEP_TRUNCATED * (fault == TRUNCATED)
        if own and (own == NEXT[role] or (role, own) == (START, SYSTEM)):
            arcs.append(("K", more, 1, own))
        arcs.append(("R", RELABEL + more, 1, NEXT[role]))
    return arcs


ARCS = [[arcs_of(mark, role) for role in range(4)] for mark in range(16)]


class Auction:
    """Node prices of a run of turns. exits: the true cost to the end behind its last turn, by role."""

    def __init__(self, marks: bytes, exits: tuple[int, ...]):
        self.marks = marks
        self.prices = [min(exits)] * (4 * len(marks)) + list(exits)
        self.true = bytearray(4 * len(marks)) + b"\1\1\1\1"

    def arcs(self, node: int) -> list[tuple[int, int, str]]:
        turn, role = divmod(node, 4)
        return [(cost + self.prices[4 * (turn + read) + after], 4 * (turn + read) + after, letter)
                for letter, cost, read, after in ARCS[self.marks[turn]][role]]

    def price(self, origin: int) -> int:
        """The true cost from a node to the end of the conversation."""
        path = [origin]
        while not self.true[path[-1]]:
            limit, following, _ = min(self.arcs(path[-1]))
            if self.prices[path[-1]] == limit:
                path.append(following)
            else:
                self.prices[path[-1]] = limit
                if len(path) > 1:
                    path.pop()
        for node in path:
            self.true[node] = 1
        return self.prices[origin]

    def script(self, role: int) -> tuple[str, int]:
        """The least of the cheapest scripts for these turns, and the role written last."""
        letters, node = [], role
        while node < 4 * len(self.marks):
            price = self.price(node)
            for _, following, letter in sorted(self.arcs(node), key=lambda arc: arc[2]):
                self.price(following)
                if (price, following, letter) in self.arcs(node):
                    break
            letters.append(letter)
            node = following
        return "".join(letters), node % 4


def cheapest_edits(marks: bytes) -> tuple[int, str]:
    """Cost and script of a whole conversation."""
    exits = tuple(INSERT * len(ending) for ending in ENDINGS)
    blocks = []
    for low in range((len(marks) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
        blocks.append((low, exits))
        auction = Auction(marks[low:low + BLOCK_TURNS], exits)
        exits = tuple(auction.price(role) for role in range(4)) if low else (auction.price(START),)
    role, scripts = START, []
    for low, behind in reversed(blocks):
        script, role = Auction(marks[low:low + BLOCK_TURNS], behind).script(role)
        scripts.append(script)
    return exits[0], "".join(scripts) + ENDINGS[role]


#: Most conversations are short, and few of their patterns differ.
short_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


def diagnosed(turns: Iterator[tuple]) -> tuple[list[int], str]:
    """Counts of a conversation's faults and the cost of repair, in the order of COUNTS; the script.

    turns: (conversation, turn number, mark) in order of their numbers."""
    marks, least, most, numbers = bytearray(), None, None, 0
    for _, number, mark in turns:
        marks.append(mark)
        if number is not None and number != most:
            least, most, numbers = number if least is None else least, number, numbers + 1
    gaps = most - least + 1 - numbers if numbers else 0
    faults = bytes(mark >> 2 for mark in marks)
    illegal = sum((a & 3, b & 3) not in LEGAL for a, b in zip(marks, marks[1:]))
    cost, script = (short_edits if len(marks) <= BLOCK_TURNS else cheapest_edits)(bytes(marks))
    return [gaps, *(faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost], script


def repaired_lines(script: str, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
    """The repaired conversation's turns as `role:text`, from (role, text) of the damaged ones."""
    role = ""
    for letter in script:
        number, text = ("", "") if letter == "I" else next(turns)
        if letter != "D":
            role = number if letter == "K" else "assistant" if role[:1] == "u" else "user"
            yield f"{role}:{text}"


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), schema.types)], schema.names)


def marked(turns: DataFrame) -> DataFrame:
    """conv_id, turn and mark of every turn, each conversation in one partition and in order."""
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    fault = F.when(end == "", BLANK).when(~F.right(end, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    # Copies of a turn meet in the partition of their conversation, so this needs no other shuffle.
    copies = Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())
    light = turns.select("conv_id", "turn", "role", "digest", role.alias("_role"), fault.alias("_fault"))
    seen = light.repartition("conv_id").withColumn("_seen", F.row_number().over(copies) > 1)
    fault = F.when(F.col("_seen") & (F.col("_fault") != BLANK), DUPLICATE).otherwise(F.col("_fault"))
    return seen.sortWithinPartitions("conv_id", *TURN_ORDER, "_seen").select(
        "conv_id", "turn", (4 * fault + F.col("_role")).alias("mark"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, its cheapest repair, and a digest of the repaired turns.

    turns: conv_id, turn, role and text; other columns are ignored. A null role or text counts as
    one space. Turns go by number, those without one first; turns of one number by role and digest.
    A turn's first fault counts: blank (white space only), duplicate (role and text of an earlier
    turn), truncated (doesn't end in one of .!?). Blank and duplicate turns have to go.

    Returns conv_id, gaps (numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbours that may not follow each other), cost, audit (a letter for each
    edit: D deletes, I inserts an empty turn, K keeps, R relabels; the least of the cheapest scripts)
    and repaired_sha256, of the repaired turns as lines `role:text`. Turns without a conv_id form one
    conversation. conversations: a table whose every conv_id is reported, with zeros, an empty audit
    and the digest of no text if it has no turns. An empty table gives an empty one.
    """
    kind = turns.schema["conv_id"].dataType
    turns = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    turns = turns.withColumn("digest", F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)))
    edited = T.StructType([T.StructField("conv_id", kind), T.StructField("counts", T.ArrayType(T.LongType())),
                           T.StructField("audit", T.StringType())])
    result = T.StructType([T.StructField("conv_id", kind), *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conversation, *diagnosed(rows)) for conversation, rows in groupby(rows_of(batches), itemgetter(0)))
        yield from in_batches(found, to_arrow_schema(edited))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conversation, rows in groupby(rows_of(batches), itemgetter(0)):
                _, counts, audit, *_ = next(rows)
                digest, gap = hashlib.sha256(), ""
                for line in repaired_lines(audit, (row[3:] for row in rows)):
                    digest.update(f"{gap}{line}".encode())
                    gap = "\n"
                yield conversation, *counts, audit, digest.hexdigest()

        yield from in_batches(repaired(), to_arrow_schema(result))

    scripts = marked(turns).mapInArrow(diagnose, edited)
    # A conversation's script comes before its turns, which are then read once and never held.
    together = scripts.unionByName(turns, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *TURN_ORDER)
    found = together.select("conv_id", "counts", "audit", "role", "text").mapInArrow(repair, result)
    if conversations is None:
        return found
    every = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "_conv_id")
    return every.join(found, F.col("_conv_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_conv_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
