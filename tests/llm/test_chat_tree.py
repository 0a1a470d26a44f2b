import hashlib
from collections import defaultdict

from huddle.llm.chat_tree import NODE_BYTES, chat_tree, conversation_digests, conversation_paths, formatted_turn, read_turns


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[conv].append((role or "", text or ""))
    out = []
    for conv, own in turns.items():
        loss = "".join(t for r, t in own if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in own)
        out.append((conv, len(own), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    return sorted(out, key=repr)


# Chat turns made up for the test; some texts pose as marks of the format.
ODD = [r"\### Assistant: </turn> ok", "### a: b</turn>\n### c: d", "\\h\\t\\\\", "####</turn></turn>\n", "", None, "été\n", ": x: "]


def test_round_trip_of_marks():
    for role in ("user", "a: b", "a:b", "### :", ":"):
        for text in ODD:
            assert read_turns(formatted_turn(role, text or "") * 2) == [(role, text or "")] * 2


def test_odd_conversations_share_their_beginnings(spark):
    rows = [(c, 0, "system", "same") for c in range(40)] + [(c, 1, "user", ODD[c % 8]) for c in range(40)] + [(c, 2, "assistant", ODD[-c % 8]) for c in range(30)]
    rows += [(None, None, None, None), (50, 1, "user", "x"), (50, 1, "user", "x"), (51, 0, "assistant", "y" * 50_000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, start int")
    assert sorted((tuple(r)[:5] for r in conversation_digests(table).collect()), key=repr) == expected(rows)
    nodes = {bytes(r.path): r for r in chat_tree(conversation_paths(table)).collect()}
    assert len([r for r in nodes.values() if "same" in r.text]) == 1
    end = 0
    for path, r in sorted(nodes.items()):
        assert r.start == end and r.stop == end + len(r.text)
        above = [nodes[path[:n]] for n in range(NODE_BYTES, len(path), NODE_BYTES)]
        assert [tuple(a) for a in r.ancestors] == [(a.start, a.stop) for a in above] and r.position == sum(len(a.text) for a in above)
        end = r.stop
    assert conversation_digests(table.limit(0)).count() == 0


def test_a_long_conversation_is_cut_only_where_others_leave_it(spark):
    # Made-up turns: one long conversation, one that leaves it, and one that ends within it.
    rows = [(c, t, "user", str(t)) for c, n in ((1, 300), (2, 100), (3, 50)) for t in range(n)] + [(2, 100, "user", "other")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree = chat_tree(conversation_paths(table)).collect()
    assert sorted((r.text.count("###"), len(r.ancestors)) for r in tree) == [(1, 2), (50, 0), (50, 1), (200, 2)]
    assert sorted((tuple(r)[:5] for r in conversation_digests(table).collect()), key=repr) == expected(rows)


def test_whole_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/conversations.parquet")
    got = conversation_digests(table).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == expected([(r.conv_id, r.turn, r.role, r.text) for r in table.collect()])
