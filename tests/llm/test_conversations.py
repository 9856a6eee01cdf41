"""Faults by hand, the cheapest edits against a search over all edits, and the repaired messages."""

import heapq
import itertools
import re

from tierline.llm.conversations import cheapest_edits, diagnosed, repaired

SCHEMA = "conv_id long, turn int, role string, text string, key string, at int"

# Made-up chats for these tests.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, None, "user", "One."), (2, 0, "user", "One."), (2, 0, "assistant", "cut o"), (2, 5, "assistant", " \n"), (2, 9, "tool", "Done. \t"),
    (3, 4, None, None), (3, 4, None, None),
    (None, 1, "assistant", "é" * 50_000 + "!"), (None, 0, "", "x."),
]


def cheapest(signature):
    """The cheapest edits by Dijkstra's search over messages taken and roles given, ties by the edits."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, taken, roles = heapq.heappop(heap)
        if taken == len(signature) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        options = [(2, "I", 0, role) for role in "ua"]
        if taken < len(signature):
            letter = signature[taken]
            options.append((3, "D", 1, ""))
            if letter != "x":
                cut = letter.isupper()
                options += [(cut, "K", 1, letter.lower())] + [(2 + cut, "R", 1, role) for role in "ua"]
        for price, edit, step, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, taken + step, roles + role))


def test_cheapest_edits_of_all_short_signatures(spark):
    signatures = ["".join(s) for n in range(4) for s in itertools.product("suaoSUAOx", repeat=n)] + ["uauxaUssaou", "xxxxx", "aaaaaa"]
    rows = cheapest_edits(spark.createDataFrame([(s,) for s in signatures * 2], "signature string")).collect()
    assert {r.signature: (r.cost, r.audit) for r in rows} == {s: cheapest(s) for s in signatures}
    assert len(rows) == len(signatures)


def test_a_long_conversation(spark):
    rows = cheapest_edits(spark.createDataFrame([("ua" * 100_000,), ("a" + "ua" * 100_000,)], "signature string")).collect()
    assert sorted((r.cost, r.audit) for r in rows) == [(0, "K" * 200_000), (2, "I" + "K" * 200_001)]


def test_faults_and_repaired_messages(spark):
    chats = spark.createDataFrame([(*c, "clash", 1) for c in CHATS], SCHEMA)
    found = diagnosed(chats)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (7, 1, 1, 1, 1, 10, "KKDDD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 1, 2, "RK"),
    }
    messages = sorted(map(tuple, repaired(chats, found).collect()), key=lambda m: (m[0] or 0, m[1]))
    assert messages == [
        (None, 1, "R", "user", "x."), (None, 2, "K", "assistant", "é" * 50_000 + "!"),
        (1, 1, "K", "system", "Be kind."), (1, 2, "K", "user", "Hello?"), (1, 3, "K", "assistant", "Hi!"),
        (2, 1, "K", "user", "One."), (2, 2, "K", "assistant", "cut o"),
    ]


def test_no_rows(spark):
    chats = spark.createDataFrame([], SCHEMA)
    assert diagnosed(chats).collect() == [] and repaired(chats, diagnosed(chats)).collect() == []
