"""The conversation trie against a dictionary of all beginnings. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from shelfline.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = set()
    for start, ids in members.items():
        below = [other for other in members if other[: len(start)] == start]
        children = sum(len(other) == len(start) + 1 for other in below)
        leaves = sum(not any(o[:-1] == other for o in members if o) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if conversations[i] == start)
        rows.add((min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids), children, leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations: dict[int, tuple]) -> list[tuple]:
    return [(i, t, role, text, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def test_trie_equals_all_beginnings(spark):
    draw = random.Random(3)
    turns = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "one two three"), ("user", "bye now")]
    made_up = {i: tuple(draw.choice(turns) for _ in range(draw.randint(0, 5))) for i in range(150)}
    made_up |= {i: (turns[0], turns[1], turns[3]) for i in range(200, 320)}
    made_up[400] = tuple(turns[i % 5] for i in range(300))
    frame = spark.createDataFrame(rows_of(made_up), SCHEMA)
    ids = spark.createDataFrame([(i,) for i in made_up], "conv_id long")
    assert {tuple(r) for r in trie.conversation_trie(frame, ids).collect()} == expected(made_up)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b", None), (1, None, None, None, None), (1, 2, "user", "b", None), (None, 0, "user", "a", None)]
    found = {tuple(r) for r in trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected({1: (("", ""), ("user", "b"), ("user", "b"))})
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_middle_first_covers_all_places():
    assert sorted(trie.middle_first(100)) == list(range(100)) and next(trie.middle_first(100)) == 50
