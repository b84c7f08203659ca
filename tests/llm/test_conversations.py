"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

import heapq
import itertools

from grantlens.llm.conversations import cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def searched(rows, longest=8):
    """Cheapest (cost, edits) by trying edits in order of cost, up to patterns of ``longest`` turns."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, edits, i, out = heapq.heappop(heap)
        if i == len(rows) and (out == "" or out.removeprefix("s") == "ua" * max(1, len(out) // 2)):
            return cost, edits
        if (cost, edits, i, out) in seen:
            continue
        seen.add((cost, edits, i, out))
        steps = [(3, "I", i, role) for role in "ua"] if len(out) < longest else []
        if i < len(rows):
            row = rows[i]
            steps.append((4, "D", i + 1, ""))
            if row != "-":
                extra = 3 * row.isupper()
                steps += [(extra, "K", i + 1, row.lower())] + [(extra + 3, "R", i + 1, role) for role in "ua"]
        for price, edit, at, role in steps:
            new = out + role
            if new.removeprefix("s") == ("ua" * longest)[:len(new.removeprefix("s"))]:
                heapq.heappush(heap, (cost + price, edits + edit, at, new))


def test_edits_are_the_cheapest_and_the_least_of_these():
    letters = "suax-UAS"
    short = ["".join(rows) for n in range(4) for rows in itertools.product(letters, repeat=n)]
    longer = ["suuaaua", "uaS-uxa", "aaaaa", "sssua", "-u-a-", "uuuuuu", "AUAU", "xsuaU"]
    for rows in short + longer:
        assert cheapest_edits(rows) == searched(rows), rows


def test_a_long_conversation_is_repaired_whole():
    cost, edits = cheapest_edits("s" + "ua" * 2000 + "u" + "ua" * 2000)
    assert cost == 3 and edits.count("I") == 1 and len(edits) == 8003


def test_faults_edits_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 3, "user", "Hello."), (1, 4, "assistant", "Hi the"),
            (1, None, "user", None), (2, 1, "user", "Why?"), (2, 2, "user", "Why not?"),
            (3, None, None, None), (4, 5, "assistant", "\t \n"), (4, 5, "assistant", "\t \n")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (1, 1, 1, 1, 2)
    assert (first.cost, first.audit) == (4 + 4 + 3, "DKKDK")
    assert [(t.role, t.text) for t in first.repaired] == [
        ("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi the")]
    assert found[2].cost == 3 and found[2].audit == "KR"
    assert [t.role for t in found[2].repaired] == ["user", "assistant"]
    assert (found[3].gaps, found[3].blank, found[3].audit, found[3].repaired) == (0, 1, "D", [])
    assert (found[4].blank, found[4].audit, found[4].illegal) == (2, "DD", 1)


def test_other_columns_and_empty_tables(spark):
    wide = spark.createDataFrame([(1, 1, "user", "Hi.", 9, "x", "y")],
                                 TURNS + ", copy long, fault string, rows string")
    (row,) = repair_conversations(wide).collect()
    assert (row.cost, row.audit) == (3, "KI") and row.repaired[1].text == ""
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
