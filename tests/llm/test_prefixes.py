"""The trie equals one built turn by turn in a dictionary."""

import hashlib

import pytest

from aerolens.llm import prefixes


def brute_force(conversations):
    """``conversations`` maps an id to its (role, text) turns."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def trie(spark, rows, listed=None):
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, depth int")
    convs = None if listed is None else spark.createDataFrame([(c,) for c in listed], "conv_id long")
    return sorted((tuple(r) for r in prefixes.conversation_trie(turns, convs).collect()), key=lambda r: r[:2])


# Made-up chat turns.
CHATS = {
    7: [("user", "hi"), ("assistant", "hello"), ("user", "héé")], 3: [("user", "hi"), ("assistant", "hello")], 10: [("user", "hi"), ("assistant", "hello")],
    2: [("user", "hi")], 5: [("userh", "i")], 6: [("", ""), ("", "")], 8: [], 9: [("user", "hi"), ("assistant", "hello"), ("user", "x"), ("user", "x"), ("user", "x")],
}


@pytest.mark.parametrize("piece", [1, 100_000])
def test_small_conversations(spark, monkeypatch, piece):
    monkeypatch.setattr(prefixes, "DIGEST_PIECE", piece)
    rows = [(c, i, r or None, t or None) for c, turns in CHATS.items() for i, (r, t) in enumerate(turns)]
    rows[0] = (7, None, "user", "hi")  # a missing number comes first
    assert trie(spark, rows + [(None, 0, "user", "lost")], [8, 7, None, 8]) == brute_force(CHATS)


def test_a_long_conversation_and_many_copies(spark):
    chats = {1: [("user", str(i)) for i in range(70)], **{i: [("user", "0"), ("user", "same")] for i in range(2, 60)}}
    chats[60] = chats[1][:64]
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    assert trie(spark, rows) == brute_force(chats)


def test_no_rows_and_no_turns(spark):
    assert trie(spark, []) == []
    assert trie(spark, [], [4, 2]) == brute_force({4: [], 2: []})
