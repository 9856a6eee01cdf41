"""Repair conversations whose messages are blank, repeated, cut off or out of order.

A whole conversation is an optional system message followed by pairs of a user's
and an assistant's message.  The cheapest repair is looked up, not searched anew
for each conversation: a signature writes a conversation as one letter per message,
for its role and fault, and conversations that end alike share the rest of their
repair.  Distinct signatures are sorted by their ends; each task walks its slice
and works out cost and best edits once for every shared ending and every state of
the grammar.

Messages are taken by turn, nulls first; ties by role, then text.  A null role or
text counts as one space.  A null ``conv_id`` is a conversation like any other.
An empty table has no conversations.  Columns other than ``conv_id``, ``turn``,
``role`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# Signature letters: s, u and a for the roles, o for any other role, in capitals
# if the text is cut off; x for a message that must go, blank or repeated.
MUST_GO = "x"
NAMES = {"u": "user", "a": "assistant"}

# The grammar: which roles each state lets follow, and the one an edit can put there.
# A conversation may end in the first and the last state.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
NEXT_ROLE = "uuau"
_NEVER = 1 << 30

Node = tuple[int, tuple[int, ...], str]


def _node(choices: Iterable[tuple[int, str]]) -> Node:
    """The node whose states have these cheapest edits, not yet counting insertions.

    A node holds the cost of its cheapest state, what each state costs more than
    that, and each state's first edit.
    """
    best = list(choices)
    for _ in best:  # an insertion leads to another state in front of the same message
        for state, role in enumerate(NEXT_ROLE):
            best[state] = min(best[state], (INSERT + best[FOLLOWS[state][role]][0], "I"))
    least = min(best)[0]
    return least, tuple(cost - least for cost, _ in best), "".join(edit for _, edit in best)


_END = _node([(0, "."), (_NEVER, "."), (_NEVER, "."), (0, ".")])


@cache
def _before(letter: str, rest: tuple[int, ...]) -> Node:
    """The node of a message in front of an ending with the costs ``rest``."""
    role, cut_off = letter.lower(), CUT_OFF * letter.isupper()
    choices = []
    for state, follows in enumerate(FOLLOWS):
        edits = [(DELETE + rest[state], "D")]
        if letter != MUST_GO:
            edits.append((RELABEL + cut_off + rest[follows[NEXT_ROLE[state]]], "R"))
            if role in follows:
                edits.append((cut_off + rest[follows[role]], "K"))
        choices.append(min(edits))
    return _node(choices)


def _edits(signature: str, nodes: list[tuple[int, Node]]) -> str:
    """Follow the best edits of a signature whose last ``i`` letters have the node ``nodes[i]``."""
    state, left, edits = START, len(signature), []
    while (edit := nodes[left][1][2][state]) != ".":
        edits.append(edit)
        if edit in "IR":
            state = FOLLOWS[state][NEXT_ROLE[state]]
        elif edit == "K":
            state = FOLLOWS[state][signature[-left].lower()]
        left -= edit != "I"
    return "".join(edits)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of signatures sorted by their ends.

    ``nodes`` holds the endings of the last signature with their total costs; the
    next one goes on from the longest ending that both share.
    """
    nodes, last = [(0, _END)], ""
    for batch in batches:
        rows = []
        for signature in batch.column("signature").to_pylist():
            backwards = signature[::-1]
            shared = len(commonprefix([last, backwards]))
            del nodes[shared + 1 :]
            for letter in backwards[shared:]:
                total, (_, rest, _) = nodes[-1]
                node = _before(letter, rest)
                nodes.append((total + node[0], node))
            last = backwards
            total, (_, costs, _) = nodes[-1]
            rows.append({"signature": signature, "cost": total + costs[START], "audit": _edits(signature, nodes)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"signature": pa.string(), "cost": pa.int64(), "audit": pa.string()}))


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """``cost`` and ``audit``, one letter per edit, of every distinct ``signature``.

    K keeps a message, R relabels it as the user's or the assistant's, D deletes it
    and I inserts an empty one.  Of equally cheap repairs the first in ASCII order is taken.
    """
    end = F.reverse("signature")
    slices = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_by_end = signatures.select("signature").distinct().repartitionByRange(slices, end).sortWithinPartitions(end)
    return sorted_by_end.mapInArrow(_repairs, "signature string, cost long, audit string")


def _messages(conversations: DataFrame) -> DataFrame:
    text = {c: F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")}
    return conversations.select(F.struct("conv_id").alias("key"), "turn", text["role"], text["text"])


def diagnosed(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbours whose roles may not follow one another.  ``blank``, ``duplicate``
    (role and text occur earlier) and ``truncated`` (the last character is not
    ``.``, ``!`` or ``?``) count messages, each under the first that applies.
    """
    same = Window.partitionBy("key").orderBy("role", "text", F.asc_nulls_first("turn"))
    by_turn = Window.partitionBy("key").orderBy(F.asc_nulls_first("turn"), "role", "text")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    repeated = (F.lag("role").over(same) == F.col("role")) & (F.lag("text").over(same) == F.col("text"))
    fault = F.when(end == "", "blank").when(repeated, "duplicate").when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated")
    rows = _messages(conversations).withColumn("fault", fault).withColumn("initial", F.left("role", F.lit(1)))
    letter = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    before = F.lag("turn").over(by_turn)
    rows = rows.select(
        "key", "turn", "fault", letter.alias("letter"), F.row_number().over(by_turn).alias("at"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(before)).alias("new_turn"),
        (~F.concat(F.lag("initial").over(by_turn), "initial").isin("su", "ua", "au")).alias("illegal"),
    )
    number = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    found = rows.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - number(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        *[number(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        number(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda m: m["letter"]), "").alias("signature"),
    )
    found = stored(found, "conversation-signatures")
    # A third of all conversations may share one signature: deal each over several tasks.
    part = F.pmod(F.xxhash64("key"), F.lit(16)).cast("int")
    repairs = cheapest_edits(found).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(15))))
    found = found.withColumn("part", part).join(repairs, ["signature", "part"])
    return found.select("key.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits, which come as its first row, to the messages after them."""
    for conv_id, group in groupby(rows, itemgetter(0)):
        number, state = 0, START
        for edit in next(group)[1]:
            role, text = ("", "") if edit == "I" else next(group)[2:]
            if edit == "D":
                continue
            if edit != "K":
                role = NAMES[NEXT_ROLE[state]]
            state, number = FOLLOWS[state][role[0]], number + 1
            yield conv_id, number, edit, role, text


def _batches(rows: Iterator[tuple], schema: pa.Schema, max_chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``max_chars`` characters in the last column."""
    size = 0

    def batch_number(row: tuple) -> int:
        nonlocal size
        size += len(row[-1]) + 100
        return size // max_chars

    for _, held in groupby(rows, batch_number):
        columns = [pa.array(column, field.type) for column, field in zip(zip(*held), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first in batches:
        schema = pa.schema([first.schema.field(0), ("number", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        rows = (row for batch in chain([first], batches) for row in zip(*[column.to_pylist() for column in batch.columns]))
        yield from _batches(_edited(rows), schema)


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The messages after the repairs that ``diagnosed`` found, numbered from 1.

    ``edit`` tells how each came about.  Messages are streamed past their
    conversation's edits, so a task never holds a whole conversation.  Those of one
    conversation follow one another in order.
    """
    audits = found.select(F.struct("conv_id").alias("key"), "audit")
    rows = _messages(conversations).withColumn("audit", F.lit(None).cast("string"))
    rows = rows.unionByName(audits, allowMissingColumns=True)
    rows = rows.repartition("key").sortWithinPartitions("key", F.desc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "text")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return rows.select("key.conv_id", "audit", "role", "text").mapInArrow(_apply, f"conv_id {kind}, number long, edit string, role string, text string")
